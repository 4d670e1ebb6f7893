-- uses: select_battery_variables
SELECT target_var, count(*) AS n_variables, count(DISTINCT archive_id) AS n_waves,
    count(DISTINCT var_label) AS n_labels, min(archive_id) AS first_wave, max(archive_id) AS last_wave
FROM select_battery_variables
WHERE target_var <> 'country'
GROUP BY target_var
