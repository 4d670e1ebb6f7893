-- uses: discover_wave_files
SELECT archive_id, file_path, 'added' AS action,
    (SELECT count(DISTINCT caseid) FROM responses WHERE archive_id = files.archive_id) AS n_respondents,
    (SELECT count(value_code) FROM responses WHERE archive_id = files.archive_id) AS n_codes,
    (SELECT count(*) FROM var_dictionary WHERE archive_id = files.archive_id) AS n_variables,
    (SELECT count(*) FROM value_labels WHERE archive_id = files.archive_id) AS n_value_labels
FROM discover_wave_files AS files
