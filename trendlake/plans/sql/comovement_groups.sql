WITH RECURSIVE links AS MATERIALIZED (
    SELECT unnest([quote_a, quote_b]) AS here, unnest([quote_b, quote_a]) AS there FROM ${true_pairs}
),
reached AS (
    SELECT here AS quote, there FROM links
    UNION
    SELECT quote, l.there FROM reached r JOIN links l ON l.here = r.there
)
SELECT quote, min(there) AS group_quote, count(*) AS group_size FROM reached GROUP BY quote
