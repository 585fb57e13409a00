-- Each distinct frame with its shape and, for data frames, its channel, seq and messages.
SELECT frame_id, market, received_at, shape,
       if(shape = 'data', CAST(doc ->> 0 AS BIGINT), NULL) AS channel,
       if(shape = 'data', CAST(doc ->> 1 AS BIGINT), NULL) AS seq,
       if(shape = 'data', texts, NULL) AS messages
FROM (
    SELECT *, CAST(json_extract(doc, '$[2][*]') AS JSON[]) AS texts,
           CASE
               WHEN json_type(doc, '$[0]') <> 'VARCHAR' AND TRY_CAST(doc ->> 0 AS DOUBLE) = 1010 THEN 'heartbeat'
               WHEN json_array_length(doc) = 3 AND json_type(doc, '$[*]') = ['UBIGINT', 'UBIGINT', 'ARRAY']
                   AND greatest(TRY_CAST(doc ->> 0 AS DOUBLE), TRY_CAST(doc ->> 1 AS DOUBLE)) < 4294967296
                   AND len(texts) = len(list_filter(texts, lambda m: json_type(m, '$[0]') = 'VARCHAR' AND CASE (m ->> 0)
                       WHEN 'o' THEN regexp_full_match(m, '\["o",-?\d+(,"-?\d+(\.\d+)?"){2}(,"\d+")?\]')
                       WHEN 'i' THEN regexp_full_match(m, '\["i",\{.*\}(,"\d+")?\]')
                           AND json_type(m, '$[1].currencyPair') = 'VARCHAR'
                           AND '[{},{}]' = regexp_replace(
                               m ->> '$[1].orderBook', '"-?\d+(\.\d+)?":"-?\d+(\.\d+)?",?', '', 'g'
                           )
                       ELSE true
                   END)) THEN 'data'
               ELSE 'malformed'
           END AS shape
    FROM (SELECT DISTINCT *, try(json(payload)) AS doc FROM raw_frames)
)
