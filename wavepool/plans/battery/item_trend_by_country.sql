-- uses: harmonize_battery_long
SELECT archive_id, year, wave, country, countryn, var,
    count(*) AS n, count(value) AS n_valid, avg(value) AS mean
FROM harmonize_battery_long LEFT JOIN countries USING (country)
WHERE year >= 2004
GROUP BY ALL
