-- Each distinct chart response with its elements and its error.
SELECT *,
       CASE WHEN try(json_type(payload)) = 'ARRAY' THEN try(json_extract(payload, '$[*]')) END AS elements,
       CASE
           WHEN http_status IS NULL OR http_status NOT BETWEEN 200 AND 299 THEN 'http'
           WHEN len(elements) = len(list_filter(elements, lambda element:
               regexp_full_match(element ->> 'date', '\d+')
               AND TRY_CAST(element ->> 'date' AS BIGINT) < 253402300800000
               AND 7 = len(list_filter(
                   json_extract_string(
                       element, ['high', 'low', 'open', 'close', 'volume', 'quoteVolume', 'weightedAverage']
                   ),
                   lambda text: regexp_full_match(text, '[-+.eE\d]+') AND isfinite(TRY_CAST(text AS DOUBLE))
               ))
           )) THEN NULL
           ELSE 'payload'
       END AS error
FROM (SELECT DISTINCT * FROM raw_charts)
