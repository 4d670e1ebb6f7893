-- uses: harmonize_scale_wide
SELECT country, countryn, min(year) AS first_year, max(year) AS last_year,
    count(DISTINCT archive_id) AS n_waves, count(*) AS n,
    coalesce(min(year) < 2004, false) AND coalesce(
        country NOT IN ('', 'CY-TCC', 'RS-KM', 'DE-E', 'DE-W', 'GB-GBN', 'GB-NIR', 'GB', 'DE'), true
    ) AS in_cohort
FROM harmonize_scale_wide LEFT JOIN countries USING (country)
GROUP BY country, countryn
