SELECT archive_id, count(*) AS n_rows, count(DISTINCT var_name) AS n_variables,
    count(DISTINCT var_name) FILTER (var_label IS NULL OR var_label = '') AS n_unlabelled
FROM var_dictionary
GROUP BY archive_id
