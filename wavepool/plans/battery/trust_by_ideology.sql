-- uses: harmonize_battery_long, harmonize_scale_wide
SELECT archive_id, w.country, var,
    CASE WHEN lrscale < 5 THEN 'left' WHEN lrscale > 6 THEN 'right'
         WHEN lrscale IS NULL THEN 'unplaced' ELSE 'centre' END AS camp,
    count(*) AS n, sum(value * weight) / sum(weight) AS mean
FROM harmonize_battery_long JOIN harmonize_scale_wide w USING (archive_id, caseid)
WHERE value IS NOT NULL AND weight >= 0
GROUP BY ALL
