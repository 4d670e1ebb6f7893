WITH hits AS (
    SELECT var_label, replacement AS concept, min(rule_no) AS rule_no
    FROM (SELECT DISTINCT var_label FROM var_dictionary)
    JOIN (SELECT * FROM label_rules WHERE kind = 'concept' AND replacement IS NOT NULL)
        ON regexp_matches(var_label, pattern, 'i')
    GROUP BY ALL
)
SELECT DISTINCT archive_id, var_name, concept, rule_no, var_label, programme, wave, timeframe
FROM var_dictionary JOIN hits USING (var_label) LEFT JOIN survey_waves USING (archive_id)
