-- The records that have both a station and a valid time.
SELECT * FROM typed_records WHERE station_id IS NOT NULL AND record_time IS NOT NULL
