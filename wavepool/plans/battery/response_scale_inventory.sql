-- uses: select_battery_variables
WITH variables AS (
    SELECT archive_id, var_name, target_var,
        coalesce(string_agg('[' || value_code || '] ' || trim(value_label, ' '), '; ' ORDER BY value_code), '')
            AS scale
    FROM select_battery_variables LEFT JOIN value_labels USING (archive_id, var_name)
    WHERE target_var <> 'country'
    GROUP BY archive_id, var_name, target_var
)
SELECT target_var, scale, count(*) AS n_variables, count(DISTINCT archive_id) AS n_waves,
    min(archive_id) AS example_wave,
    row_number() OVER (PARTITION BY target_var ORDER BY count(*) DESC, scale) = 1 AS is_usual
FROM variables
GROUP BY target_var, scale
