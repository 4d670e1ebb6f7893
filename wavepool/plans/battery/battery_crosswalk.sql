-- uses: select_battery_variables, variable_levels
WITH ruled AS (
    SELECT *,
        CASE WHEN target_var = 'country' THEN 'keep'
             WHEN regexp_matches(value, 'know|DK|NA|Inap') THEN 'missing'
             WHEN archive_id IN ('SV5140', 'SV5620')
                 THEN if(regexp_full_match(value_code, '[1-9]|10'), 'shift', 'keep')
             WHEN archive_id = 'SV3580' THEN if(regexp_full_match(value_code, '[1-4]'), 'reverse', 'keep')
             WHEN value_code IN ('1', '2') THEN 'binary'
             WHEN value_code = '3' THEN 'missing'
             ELSE 'unmapped' END AS action
    FROM select_battery_variables JOIN variable_levels USING (archive_id, var_name)
    WHERE value_code IS NOT NULL
)
SELECT archive_id, var_name, target_var, value_code, value, n,
    CASE action WHEN 'keep' THEN value_code
                WHEN 'shift' THEN (TRY_CAST(value_code AS INTEGER) - 1)::VARCHAR
                WHEN 'reverse' THEN (4 - TRY_CAST(value_code AS INTEGER))::VARCHAR
                WHEN 'binary' THEN if(value_code = '1', '1', '0') END AS target_value,
    if(action IN ('missing', 'unmapped'), action, 'mapped') AS status
FROM ruled
