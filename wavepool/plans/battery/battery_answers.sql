-- uses: battery_crosswalk
SELECT archive_id, caseid, var_name, value_code, target_var AS var, status,
    CASE WHEN regexp_full_match(target_value, '-?[0-9]+(\.[0-9]+)?') THEN target_value::DOUBLE END
        AS number
FROM responses JOIN battery_crosswalk USING (archive_id, var_name, value_code)
