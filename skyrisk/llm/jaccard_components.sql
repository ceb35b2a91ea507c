-- uses: folded_documents
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id, array_to_string(words[place:place + 3], ' ') AS shingle
    FROM folded_documents, unnest(range(1, greatest(len(words) - 3, 1) + 1)) AS t(place)
    WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM folded_documents LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shingles
    FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY ALL
), links AS (
    SELECT one, other
    FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shingles >= 85 * (a.n_shingles + b.n_shingles - shingles)
), reachable AS (
    SELECT doc_id, doc_id AS reached FROM sizes
    UNION
    SELECT doc_id, other FROM reachable JOIN links ON one = reached
)
SELECT
    doc_id,
    n_shingles,
    min(reached) AS component_id,
    count(*) OVER (PARTITION BY min(reached)) AS component_size
FROM sizes JOIN reachable USING (doc_id)
GROUP BY doc_id, n_shingles
