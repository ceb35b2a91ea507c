-- Every document's text with A to Z lowered, and its words between white space.
SELECT
    doc_id,
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
        AS folded,
    regexp_extract_all(folded, '[^\x20\x09-\x0D]+') AS words
FROM documents
