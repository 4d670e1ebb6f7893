WITH grouped AS (
    SELECT archive_id, var_label, count(var_group) AS n_groups,
        string_agg(var_group, '; ' ORDER BY var_group) AS group_list
    FROM (SELECT DISTINCT * FROM var_groups WHERE var_label IS NOT NULL)
    GROUP BY ALL
), listed AS (
    SELECT archive_id, var_label, count(DISTINCT var_name) AS n_variables
    FROM var_dictionary SEMI JOIN var_groups USING (archive_id)
    WHERE var_label IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT * FROM grouped FULL JOIN listed USING (archive_id, var_label)
)
SELECT archive_id, var_label,
    CASE WHEN c.n_variables IS NULL THEN 'groups_only'
         WHEN c.n_groups IS NULL THEN 'dictionary_only' ELSE 'both' END AS status,
    coalesce(c.n_variables, 0) AS n_variables, coalesce(c.n_groups, 0) AS n_groups, group_list,
    coalesce(c.n_groups > 1, false) AS in_several_groups, wave, timeframe
FROM compared c LEFT JOIN (SELECT DISTINCT * FROM survey_waves) USING (archive_id)
