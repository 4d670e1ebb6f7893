-- uses: select_scale_variables, select_battery_variables
SELECT series, archive_id, target_var, string_agg(var_name, ', ' ORDER BY var_pos, var_name) AS var_names
FROM (
    SELECT 'left_right' AS series, * FROM select_scale_variables
    UNION ALL
    SELECT 'trust', * FROM select_battery_variables
)
GROUP BY series, archive_id, target_var
