-- uses: harmonize_battery_long
SELECT country, count(*) AS n_waves,
    (row_number() OVER (ORDER BY count(*), country NULLS LAST))::INTEGER AS position
FROM (SELECT DISTINCT country, wave, year FROM harmonize_battery_long)
GROUP BY country
