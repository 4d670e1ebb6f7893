-- uses: variable_levels
WITH numbered AS (
    SELECT *, count(*) OVER (PARTITION BY archive_id, var_name) AS n_levels,
        row_number() OVER (
            PARTITION BY archive_id, var_name
            ORDER BY CASE WHEN regexp_full_match(value_code, '-?[0-9]+(\.[0-9]+)?')
                          THEN value_code::DOUBLE END NULLS LAST,
                CASE WHEN regexp_full_match(value_code, '-?[0-9]+(\.[0-9]+)?')
                     THEN TRY_CAST(value_code AS DECIMAL(38, 18)) END NULLS LAST,
                value_code NULLS LAST
        ) AS npos
    FROM variable_levels
), template AS (
    SELECT archive_id, var_name, npos::INTEGER AS npos, value || ': ' || n AS value_n, value, value_code, n
    FROM numbered
    WHERE n_levels < 1000
    UNION ALL
    SELECT DISTINCT archive_id, var_name, NULL, NULL, NULL, NULL, NULL FROM numbered WHERE n_levels >= 1000
)
SELECT archive_id, var_name, var_label, npos, value_n, value, value_code, n
FROM template LEFT JOIN (SELECT DISTINCT * FROM var_dictionary) USING (archive_id, var_name)
