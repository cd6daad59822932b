SELECT msg_offset, typed.* FROM typed_records WHERE source = 'topic' AND record_time IS NOT NULL
