SELECT DISTINCT * EXCLUDE (msg_offset, published_at) FROM accepted_messages
