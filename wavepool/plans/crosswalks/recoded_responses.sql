-- uses: merge_crosswalk_edits
SELECT archive_id, caseid, var_name, value_code, target_var, target_value,
    coalesce(m.status, 'unmapped') AS status
FROM (SELECT * FROM responses SEMI JOIN merge_crosswalk_edits USING (archive_id, var_name))
LEFT JOIN merge_crosswalk_edits m USING (archive_id, var_name, value_code)
WHERE value_code IS NOT NULL
