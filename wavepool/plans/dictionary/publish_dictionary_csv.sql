SELECT DISTINCT archive_id, var_name, var_label, var_pos, wave, description, timeframe
FROM var_dictionary LEFT JOIN survey_waves USING (archive_id)
