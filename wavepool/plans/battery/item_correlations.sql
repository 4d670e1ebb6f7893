-- uses: harmonize_battery_long
SELECT archive_id, a.country, a.var AS var_a, b.var AS var_b, count(*) AS n,
    CASE WHEN min(a.value) = max(a.value) OR min(b.value) = max(b.value) THEN NULL
         WHEN abs(corr(a.value, b.value)) < 1e-9 THEN 0
         ELSE corr(a.value, b.value) END AS correlation
FROM harmonize_battery_long a JOIN harmonize_battery_long b USING (archive_id, caseid)
WHERE a.var < b.var AND a.value IS NOT NULL AND b.value IS NOT NULL
GROUP BY archive_id, a.country, a.var, b.var
