-- uses: harmonize_scale_wide
WITH points AS (
    SELECT archive_id, country, lrscale, count(*) AS n,
        sum(weight) / sum(sum(weight)) OVER (PARTITION BY archive_id, country) AS share
    FROM harmonize_scale_wide
    WHERE lrscale IS NOT NULL AND weight > 0
    GROUP BY archive_id, country, lrscale
)
SELECT *, sum(share) OVER (PARTITION BY archive_id, country ORDER BY lrscale) AS cumulative_share
FROM points
