SELECT * EXCLUDE (published_at)
FROM accepted_messages
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY record_time DESC, msg_offset DESC) = 1
