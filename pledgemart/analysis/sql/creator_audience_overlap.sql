-- Each creator's five largest overlaps.
SELECT
    creator_id,
    row_number() OVER (PARTITION BY creator_id ORDER BY shared DESC, other_creator_id)::INT
        AS overlap_rank,
    other_creator_id,
    shared AS shared_patrons,
    100 * shared / size AS audience_share_pct
FROM ${shared_patrons}
QUALIFY overlap_rank <= 5
