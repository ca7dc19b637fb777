SELECT gudang_id, suhu, kelembaban, event_time, status FROM message_pairs
