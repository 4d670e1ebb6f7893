WITH candidates AS (
    SELECT *, 'country' AS role FROM var_dictionary WHERE contains(var_label, 'ISO ')
    UNION
    SELECT *, 'weight' FROM var_dictionary
    WHERE var_label IN (SELECT pattern FROM label_rules WHERE kind = 'weight')
), chosen AS (
    SELECT * FROM candidates
    QUALIFY row_number() OVER (PARTITION BY archive_id, role ORDER BY var_pos, var_name) = 1
)
SELECT archive_id, caseid, max(value_code) FILTER (role = 'country') AS country,
    coalesce(nullif(max(TRY_CAST(value_code AS DOUBLE))
        FILTER (role = 'weight' AND regexp_full_match(value_code, '-?[0-9]+(\.[0-9]+)?')), 0), 1) AS weight
FROM responses LEFT JOIN chosen USING (archive_id, var_name)
GROUP BY archive_id, caseid
