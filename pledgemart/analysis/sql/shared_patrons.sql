-- Every ordered pair of creators with a patron in common, and the sizes of both audiences.
WITH audiences AS (
    SELECT *, count(*) OVER (PARTITION BY creator_id) AS size
    FROM (SELECT DISTINCT creator_id, patron_id FROM pledges)
)
SELECT
    one.creator_id,
    other.creator_id AS other_creator_id,
    one.size,
    other.size AS other_size,
    count(*) AS shared
FROM audiences AS one JOIN audiences AS other USING (patron_id)
WHERE one.creator_id <> other.creator_id
GROUP BY ALL
