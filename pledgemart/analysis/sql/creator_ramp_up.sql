-- Per quarter of the first pledge: creators who gained fewer than 20 patrons in six months.
WITH gains AS (
    SELECT creator_id, min(started_at)::DATE AS gained_on
    FROM pledges
    GROUP BY creator_id, patron_id
), launches AS (
    SELECT creator_id, min(gained_on) AS launched_on FROM gains GROUP BY ALL
), early AS (
    SELECT launched_on, count(*) AS patrons
    FROM launches JOIN gains USING (creator_id)
    WHERE gained_on < launched_on + INTERVAL 6 MONTHS
        AND launched_on + INTERVAL 6 MONTHS <= DATE '2025-01-01'
    GROUP BY creator_id, launched_on
)
SELECT
    date_trunc('quarter', launched_on)::DATE AS launch_quarter,
    count(*) AS creator_count,
    avg(patrons) AS avg_patrons,
    count(*) FILTER (patrons < 20) AS stalled_creators,
    100 * stalled_creators / creator_count AS stalled_pct,
    40 AS target_pct
FROM early
GROUP BY launch_quarter
