SELECT gudang_id, suhu, kelembaban, event_time, humidity_time, 'Bahaya tinggi! Barang berisiko rusak' AS status
FROM history_pairs WHERE hot AND damp
