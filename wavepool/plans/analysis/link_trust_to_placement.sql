-- uses: harmonize_battery_long, harmonize_scale_wide
SELECT trust.*, lrscale, weight_cal
FROM harmonize_battery_long AS trust
LEFT JOIN harmonize_scale_wide USING (archive_id, caseid)
