-- uses: scale_trend
SELECT country, archive_id, mid_survey, mean,
    lag(archive_id) OVER series AS previous_archive_id,
    lag(mean) OVER series AS previous_mean,
    (mid_survey - lag(mid_survey) OVER series)::INTEGER AS days_between,
    sqrt(se * se + lag(se * se) OVER series) AS se_change,
    abs(mean - previous_mean) > 1.96 * se_change + 1e-9 AS is_jump
FROM scale_trend
WHERE country IS NOT NULL AND mid_survey IS NOT NULL AND mean IS NOT NULL AND se IS NOT NULL
WINDOW series AS (PARTITION BY country ORDER BY mid_survey, archive_id)
