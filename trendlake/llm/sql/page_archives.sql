-- What the archives say of each page: its payload's size and digest, and the response that it revisits.
WITH payloads AS (
    SELECT page_id,
           octet_length(encode(coalesce(html, ''))) AS payload_bytes,
           sha1(coalesce(html, '')) AS payload_digest,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS latest,
           payload_bytes >= 1000 AND page_id < latest AS revisits
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN revisits THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN revisits THEN latest END AS refers_to
FROM payloads
