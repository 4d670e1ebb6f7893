WITH asked AS (
    SELECT programme, archive_id, var_name,
        array_to_string(regexp_extract_all(lower(var_label), '[\pL0-9]+'), ' ') AS question,
        TRY_CAST(regexp_extract(timeframe, '[0-9]{4}') AS INTEGER) AS year
    FROM var_dictionary JOIN survey_waves USING (archive_id)
)
SELECT programme, question, count(DISTINCT archive_id) AS n_waves,
    count(DISTINCT var_name) AS n_names, min(year) AS first_year, max(year) AS last_year
FROM asked
WHERE question <> ''
GROUP BY programme, question
HAVING n_waves >= 2
