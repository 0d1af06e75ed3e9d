WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), words AS (
    SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word
    FROM split
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER ahead AS shingle
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY count(*) OVER ahead = 5 OR place = 1
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
), common AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY ALL
), links AS (
    SELECT one, other
    FROM common JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 75 * (a.n_shingles + b.n_shingles - shared)
), reachable AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT doc_id, other FROM reachable JOIN links ON one = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM sizes JOIN reachable USING (doc_id)
GROUP BY doc_id, n_shingles
