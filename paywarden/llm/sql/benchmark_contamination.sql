WITH texts AS (
    SELECT doc_id, item_id, regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
           ) AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id::VARCHAR AS item_id, text FROM benchmark)
), widths AS (
    SELECT DISTINCT least(len(words), 10) AS width FROM texts WHERE item_id IS NOT NULL AND len(words) > 0
), phrases AS (
    SELECT doc_id, item_id, width, unnest(range(len(words) - width + 1)) AS start,
           unnest([array_to_string(words[i + 1 : i + width], ' ') FOR i IN range(len(words) - width + 1)]) AS phrase
    FROM texts JOIN widths ON item_id IS NULL OR width = least(len(words), 10)
), hits AS (
    SELECT d.doc_id, i.item_id, unnest(range(d.start, d.start + d.width)) AS place
    FROM phrases d JOIN phrases i USING (phrase)
    WHERE d.doc_id IS NOT NULL AND i.item_id IS NOT NULL
), found AS (
    SELECT doc_id, count(DISTINCT place) AS places, list_sort(list(DISTINCT item_id)) AS ids FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(places, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
       sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM texts LEFT JOIN found USING (doc_id)
WHERE doc_id IS NOT NULL
