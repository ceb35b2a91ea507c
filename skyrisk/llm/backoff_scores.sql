-- uses: folded_documents
WITH words AS (
    SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS c FROM folded_documents
), trigrams AS (
    SELECT *, lag(c, 2) OVER text AS a, lag(c) OVER text AS b
    FROM words WINDOW text AS (PARTITION BY doc_id ORDER BY place)
), elsewhere AS (
    SELECT
        doc_id,
        place,
        count(*) OVER () - count(*) OVER (PARTITION BY doc_id) AS n0,
        count(c) OVER (PARTITION BY c) - count(c) OVER (PARTITION BY c, doc_id) AS n1,
        count(b) OVER (PARTITION BY b, c) - count(b) OVER (PARTITION BY b, c, doc_id) AS n2,
        count(a) OVER (PARTITION BY a, b, c) - count(a) OVER (PARTITION BY a, b, c, doc_id) AS n3
    FROM trigrams
), scored AS (
    SELECT
        doc_id,
        n1,
        least(place, 3) - CASE WHEN n3 > 0 THEN 3 WHEN n2 > 0 THEN 2 ELSE 1 END AS dropped,
        CASE
            WHEN n3 > 0 THEN n3 / lag(n2) OVER text
            WHEN n2 > 0 THEN n2 / lag(n1) OVER text
            ELSE (n1 + 1) / (n0 + 1)
        END AS ratio
    FROM elsewhere WINDOW text AS (PARTITION BY doc_id ORDER BY place)
)
SELECT
    doc_id,
    count(ratio) AS n_words,
    count(*) FILTER (dropped > 0) AS n_backed_off,
    count(*) FILTER (n1 = 0) AS n_unseen,
    coalesce(sum(log10(ratio * pow(0.4, dropped))), 0) AS log10_score,
    pow(10, -log10_score / nullif(n_words, 0)) AS perplexity
FROM folded_documents LEFT JOIN scored USING (doc_id)
GROUP BY doc_id
