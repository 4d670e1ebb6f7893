-- uses: harmonize_battery_long
WITH answers AS (
    SELECT *, year - lag(year) OVER (PARTITION BY country, var ORDER BY year) - 1 AS gap
    FROM harmonize_battery_long
    WHERE value IS NOT NULL AND year IS NOT NULL
)
SELECT country, var, count(*) AS n_valid, count(DISTINCT archive_id) AS n_waves,
    count(DISTINCT year) AS n_years, min(year) AS first_year, max(year) AS last_year,
    greatest(max(gap), 0) AS longest_gap
FROM answers
GROUP BY country, var
