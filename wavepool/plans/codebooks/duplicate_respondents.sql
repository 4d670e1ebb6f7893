WITH ids AS (
    SELECT archive_id, var_name
    FROM var_dictionary SEMI JOIN (SELECT pattern FROM label_rules WHERE kind = 'id')
        ON regexp_matches(var_label, pattern, 'i')
), records AS (
    SELECT archive_id, caseid, list([var_name, value_code] ORDER BY var_name) AS record
    FROM responses ANTI JOIN ids USING (archive_id, var_name)
    WHERE value_code IS NOT NULL
    GROUP BY archive_id, caseid
)
SELECT archive_id, caseid, min(caseid) OVER same AS first_caseid, count(*) OVER same AS n_copies,
    len(record) AS n_answers
FROM records
WINDOW same AS (PARTITION BY archive_id, record)
QUALIFY n_copies > 1
