-- The typed messages that the observation table takes.
SELECT msg_offset, published_at, typed.*
FROM checked_records
WHERE source = 'topic' AND reasons IS NULL
