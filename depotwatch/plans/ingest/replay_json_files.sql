SELECT gudang_id, reading AS suhu, event_time FROM history WHERE kind = 'temperature' AND high
