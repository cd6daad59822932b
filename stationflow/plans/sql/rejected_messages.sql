SELECT msg_offset, station_id, reasons, octet_length(payload)::INTEGER AS payload_bytes
FROM checked_records
WHERE source = 'topic' AND reasons IS NOT NULL
