-- The parsed frames with the verdict on each.
SELECT *,
       CASE
           WHEN shape <> 'data' THEN shape
           WHEN channel <> first_value(channel) OVER (PARTITION BY market, shape ORDER BY received_at, frame_id)
               THEN 'foreign'
           WHEN row_number() OVER (PARTITION BY market, channel, seq ORDER BY received_at, frame_id) = 1 THEN 'kept'
           ELSE 'resent'
       END AS verdict
FROM ${parsed_frames}
