SELECT station_id, record_time, object_key, text AS message
FROM stamped_records
ANTI JOIN (FROM stamped_records WHERE source = 'topic') USING (station_id, record_time)
WHERE source = 'archive' AND record_time >= TIMESTAMP '2024-03-08 18:00:00'
QUALIFY row_number() OVER (PARTITION BY station_id, record_time
                           ORDER BY uploaded_at DESC, text DESC, object_key DESC) = 1
