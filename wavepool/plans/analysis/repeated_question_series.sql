-- uses: repeated_questions, respondent_roles, fieldwork_dates
WITH worded AS (
    SELECT DISTINCT programme, archive_id, var_name,
        array_to_string(regexp_extract_all(lower(var_label), '[\pL0-9]+'), ' ') AS question
    FROM var_dictionary JOIN survey_waves USING (archive_id)
), sources AS (
    SELECT * FROM worded
    SEMI JOIN repeated_questions USING (programme, question)
    SEMI JOIN value_labels USING (archive_id, var_name)
), answers AS (
    SELECT programme, question, archive_id, country,
        coalesce(trim(lower(value_label), ' '), value_code) AS answer, count(*) AS n, sum(weight) AS mass
    FROM responses JOIN sources USING (archive_id, var_name)
    JOIN respondent_roles USING (archive_id, caseid)
    LEFT JOIN value_labels USING (archive_id, var_name, value_code)
    WHERE value_code IS NOT NULL AND weight > 0
        AND NOT regexp_matches(coalesce(value_label, ''), 'know|DK|NA|Inap')
    GROUP BY ALL
)
SELECT answers.programme, question, archive_id, year, mid_survey, country, answer, n,
    mass / sum(mass) OVER (PARTITION BY archive_id, country, question) AS share
FROM answers JOIN fieldwork_dates USING (archive_id)
