SELECT msg_offset, station_id, record_time, published_at
FROM stamped_records m
WHERE source = 'topic' AND NOT EXISTS (
    SELECT 1 FROM stamped_records a
    WHERE a.source = 'archive' AND a.station_id = m.station_id AND a.record_time = m.record_time
      AND a.uploaded_at BETWEEN m.published_at - INTERVAL 1 HOUR
                            AND m.published_at + INTERVAL 1 HOUR
)
