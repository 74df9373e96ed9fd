WITH texts AS (
    SELECT doc_id, regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
           ) AS words
    FROM documents
), trigrams AS (
    SELECT doc_id, place, lag(word, 2) OVER in_text AS first, lag(word) OVER in_text AS second, word
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)
), elsewhere AS (
    SELECT doc_id, place, count(*) OVER () - 1 AS all_words, count(*) OVER (PARTITION BY word) - 1 AS unigram,
           if(place > 1, count(*) OVER (PARTITION BY second, word) - 1, 0) AS bigram,
           if(place > 2, count(*) OVER (PARTITION BY first, second, word) - 1, 0) AS trigram
    FROM trigrams
), scored AS (
    SELECT doc_id, least(place - 1, 2) - (bigram > 0)::INT - (trigram > 0)::INT AS given_up,
           CASE WHEN trigram > 0 THEN trigram / lag(bigram) OVER in_text
                WHEN bigram > 0 THEN bigram / lag(unigram) OVER in_text
                ELSE (unigram + 1) / (all_words + 1) END AS frequency
    FROM elsewhere
    WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, count(frequency) AS n_words, count(*) FILTER (given_up > 0) AS n_backoffs,
       coalesce(fsum(log10(frequency * 0.4 ** given_up)), 0) AS log10_score,
       10 ** (-log10_score / nullif(n_words, 0)) AS perplexity
FROM documents LEFT JOIN scored USING (doc_id)
GROUP BY doc_id
