-- Each published post with the members who could see it and the patrons who engaged with it.
WITH kept AS (
    SELECT * FROM posts
    QUALIFY row_number() OVER (
        PARTITION BY post_id
        ORDER BY _loaded_at DESC, creator_id DESC, title DESC, post_type DESC, access_level DESC,
            minimum_tier_id DESC, published_at DESC, is_pinned DESC
    ) = 1
), audience AS (
    SELECT DISTINCT post_id, patron_id, true AS is_member
    FROM kept
    JOIN pledges USING (creator_id)
    LEFT JOIN tiers AS needed ON needed.tier_id = if(access_level = 'tier_specific', minimum_tier_id, NULL)
    LEFT JOIN tiers AS held ON held.tier_id = pledges.tier_id
    WHERE started_at < published_at AND (ended_at IS NULL OR ended_at >= published_at)
        AND (needed.tier_rank IS NULL OR held.tier_rank >= needed.tier_rank)
), engaged AS (
    SELECT post_id, patron_id, sum(engagement_weight) AS score
    FROM ${stg_engagement_events}
    GROUP BY ALL
)
SELECT
    post_id,
    creator_id,
    published_at::TIMESTAMP AS published_at,
    count(is_member) AS audience_patrons,
    count(score) AS engaged_patrons,
    count(score) FILTER (is_member) AS reached_patrons,
    ifnull(sum(score), 0)::BIGINT AS engagement_score,
    100 * reached_patrons / nullif(audience_patrons, 0) AS reach_pct
FROM kept
LEFT JOIN (FROM audience FULL JOIN engaged USING (post_id, patron_id)) USING (post_id)
WHERE published_at IS NOT NULL
GROUP BY 1, 2, 3
