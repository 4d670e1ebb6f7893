-- uses: item_trend_by_country
SELECT archive_id, year, macro_region, var, count(*) AS n_countries,
    sum(t.n_valid)::BIGINT AS n_valid, avg(t.mean) AS mean, min(t.mean) AS lowest, max(t.mean) AS highest
FROM item_trend_by_country t JOIN countries USING (country)
WHERE t.n_valid > 0
GROUP BY archive_id, year, macro_region, var
