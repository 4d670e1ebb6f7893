-- uses: recoded_responses, merge_crosswalk_edits
WITH problems AS (
    SELECT archive_id, var_name, value_code, 'unmapped' AS problem, count(*) AS n
    FROM recoded_responses
    WHERE status = 'unmapped'
    GROUP BY archive_id, var_name, value_code
    UNION ALL
    SELECT archive_id, var_name, value_code, 'unused', 0
    FROM (SELECT * FROM merge_crosswalk_edits SEMI JOIN responses USING (archive_id, var_name))
    ANTI JOIN responses USING (archive_id, var_name, value_code)
)
SELECT problems.*, value_label
FROM problems LEFT JOIN value_labels USING (archive_id, var_name, value_code)
