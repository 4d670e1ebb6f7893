-- uses: select_scale_variables, variable_levels
SELECT archive_id, var_name, target_var, value_code, value, n,
    CASE WHEN target_var = 'country' THEN value_code
         WHEN regexp_full_match(value_code, '-?[0-9]+(\.[0-9]+)?')
             AND TRY_CAST(value_code AS DOUBLE) BETWEEN 1 AND 10 THEN value_code END AS target_value,
    CASE WHEN target_value IS NULL THEN 'missing' ELSE 'mapped' END AS status
FROM select_scale_variables JOIN variable_levels USING (archive_id, var_name)
WHERE target_var IN ('country', 'lrscale') AND value_code IS NOT NULL
