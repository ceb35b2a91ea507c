-- uses: folded_documents
WITH texts AS (
    SELECT doc_id, regexp_extract_all(folded, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM folded_documents
), items AS (
    SELECT item_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM benchmark
), windows AS (
    SELECT
        item_id,
        least(len(words), 13) AS size,
        array_to_string(words[place:place + 12], ' ') AS run
    FROM items, unnest(range(1, greatest(len(words) - 12, 1) + 1)) AS t(place)
    WHERE len(words) > 0
), runs AS (
    SELECT doc_id, place, size, array_to_string(words[place:place + size - 1], ' ') AS run
    FROM texts, (SELECT DISTINCT size FROM windows), unnest(range(1, len(words) + 1)) AS t(place)
), hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + size)) AS word
    FROM runs JOIN windows USING (run, size)
)
SELECT
    doc_id,
    any_value(len(words)) AS n_words,
    count(DISTINCT word) AS n_hit,
    count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
GROUP BY doc_id
