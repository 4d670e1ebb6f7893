WITH counts AS (SELECT archive_id, var_name, value_code, count(*) AS n FROM responses GROUP BY ALL),
labelled AS (SELECT * FROM value_labels SEMI JOIN counts USING (archive_id, var_name))
SELECT archive_id, var_name, value_code, coalesce(counts.n, 0) AS n,
    CASE WHEN value_code IS NULL THEN 'NA' WHEN value_label IS NULL THEN value_code
         ELSE '[' || value_code || '] ' || value_label END AS value
FROM counts FULL JOIN labelled USING (archive_id, var_name, value_code)
