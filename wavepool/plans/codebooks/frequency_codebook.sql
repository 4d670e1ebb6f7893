SELECT archive_id, wave, var_name, var_label, value_code, value_label, n
FROM (SELECT archive_id, var_name, value_code, count(*) AS n FROM responses GROUP BY ALL)
LEFT JOIN value_labels USING (archive_id, var_name, value_code)
LEFT JOIN (SELECT DISTINCT * FROM var_dictionary) USING (archive_id, var_name)
LEFT JOIN (SELECT DISTINCT * FROM survey_waves) USING (archive_id)
