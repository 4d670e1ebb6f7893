-- uses: harmonize_scale_wide
SELECT archive_id, country, count(*) AS n_valid,
    sum(lrscale * weight) / nullif(sum(weight), 0) AS mean,
    sum(lrscale * weight_cal) / count(*) AS mean_by_count,
    stddev_samp(lrscale) / sqrt(count(*)) AS se,
    mean - 1.96 * se AS ci_low, mean + 1.96 * se AS ci_high
FROM harmonize_scale_wide
WHERE lrscale IS NOT NULL AND weight_cal IS NOT NULL
GROUP BY archive_id, country
