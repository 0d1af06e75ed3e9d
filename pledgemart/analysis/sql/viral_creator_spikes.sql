-- Each creator's best fourteen days for gaining patrons.
WITH gains AS (
    SELECT creator_id, min(started_at)::DATE AS day FROM pledges GROUP BY creator_id, patron_id
)
SELECT
    creator_id,
    peak_start_date,
    count(*) FILTER (day - peak_start_date BETWEEN 0 AND 13) AS peak_new_patrons,
    count(*) AS total_patrons,
    100 * peak_new_patrons / total_patrons AS peak_share_pct,
    peak_new_patrons >= 500 AS is_viral
FROM (SELECT DISTINCT creator_id, day AS peak_start_date FROM gains) JOIN gains USING (creator_id)
GROUP BY creator_id, peak_start_date
QUALIFY
    row_number() OVER (PARTITION BY creator_id ORDER BY peak_new_patrons DESC, peak_start_date) = 1
