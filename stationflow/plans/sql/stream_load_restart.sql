SELECT msg_offset, published_at >= TIMESTAMP '2024-03-09 18:00:00' AS arrived_while_down,
       * EXCLUDE (msg_offset, published_at)
FROM accepted_messages
