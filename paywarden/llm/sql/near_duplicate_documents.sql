WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
           ) AS words
    FROM documents
), pairs AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER in_text) AS shingle
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place = 1 OR lead(word) OVER in_text IS NOT NULL
), members AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM pairs
), links AS MATERIALIZED (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM members a JOIN members b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT doc_id, other FROM reach JOIN links ON one = reached
)
SELECT doc_id, (SELECT count(*) FROM members m WHERE m.doc_id = reach.doc_id) AS n_shingles,
       min(reached) AS component_id, doc_id = component_id AS kept
FROM reach
GROUP BY doc_id
