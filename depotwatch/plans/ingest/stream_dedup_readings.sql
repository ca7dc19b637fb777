SELECT DISTINCT kind, gudang_id, event_time, reading FROM complete_messages
