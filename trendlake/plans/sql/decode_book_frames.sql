SELECT frame_id, msg_idx, market, received_at, channel, seq, kind,
       CAST(json_array_length(msg) AS INTEGER) AS n_fields, CAST(msg AS VARCHAR) AS msg
FROM ${feed_messages}
