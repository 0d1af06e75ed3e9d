-- Creators grouped by everything that can be reached over links of shared patrons.
WITH RECURSIVE links AS (
    SELECT creator_id, other_creator_id
    FROM ${shared_patrons}
    WHERE shared >= 2 AND 20 * shared >= size + other_size - shared
), reach (origin, reached) AS (
    SELECT creator_id, creator_id FROM pledges
    UNION
    SELECT origin, other_creator_id FROM reach JOIN links ON creator_id = reached
)
SELECT
    origin AS creator_id,
    min(reached) AS group_id,
    count(*) AS group_size,
    (SELECT count(*) FROM links WHERE links.creator_id = origin) AS link_count
FROM reach
GROUP BY origin
