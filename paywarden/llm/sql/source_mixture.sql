WITH rates AS (
    SELECT source, sqrt(size) / sum(sqrt(size)) OVER () AS target_share, target_share * sum(size) OVER () / size AS rate
    FROM (SELECT source, sum(coalesce(length(text), 0) + 1) AS size FROM documents GROUP BY source)
), distributions AS (
    SELECT source, sum(exp(k * ln(rate) - rate - lgamma(k + 1))) OVER (PARTITION BY source ORDER BY k) AS up_to_k
    FROM (SELECT *, unnest(range(ceil(3 * rate + 40)::BIGINT)) AS k FROM rates)
), drawn AS (
    SELECT doc_id, d.source, text, target_share, rate, (
               SELECT count(*) FROM distributions p
               WHERE p.source IS NOT DISTINCT FROM d.source
                 AND up_to_k <= ('0x' || md5(concat_ws(':', 42, doc_id))[:13])::BIGINT / 2 ** 52
           ) AS copies
    FROM documents d JOIN rates r ON d.source IS NOT DISTINCT FROM r.source
)
SELECT *, ('0x' || md5(concat_ws(':', 42, doc_id, copy))[:13])::BIGINT AS shuffle_key
FROM (SELECT *, unnest(range(copies)) AS copy FROM drawn)
