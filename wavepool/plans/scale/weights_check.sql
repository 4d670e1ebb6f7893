-- uses: harmonize_scale_wide
SELECT archive_id, country, count(*) AS n, avg(weight) AS mean_weight,
    count(*) FILTER (weight < 0) AS n_negative,
    avg(weight_cal) AS mean_cal, min(weight_cal) AS min_cal, max(weight_cal) AS max_cal,
    sum(weight_cal) ** 2 / sum(weight_cal ** 2) AS effective_n
FROM harmonize_scale_wide
GROUP BY archive_id, country
