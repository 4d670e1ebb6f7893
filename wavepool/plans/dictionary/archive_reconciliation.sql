WITH listed AS (SELECT DISTINCT archive_id, var_name FROM var_dictionary),
held AS (SELECT archive_id, var_name, count(*) AS n FROM responses GROUP BY ALL),
cases AS (SELECT DISTINCT archive_id, caseid FROM responses),
sizes AS (SELECT archive_id, count(*) AS size FROM cases GROUP BY ALL),
findings AS (
    SELECT archive_id, 'meta' AS kind FROM survey_waves
    UNION ALL SELECT archive_id, 'listed' FROM listed
    UNION ALL SELECT archive_id, 'held' FROM held
    UNION ALL SELECT archive_id, 'not listed' FROM held ANTI JOIN listed USING (archive_id, var_name)
    UNION ALL SELECT archive_id, 'not held' FROM listed ANTI JOIN held USING (archive_id, var_name)
    UNION ALL SELECT archive_id, 'case' FROM cases
    UNION ALL SELECT archive_id, 'short' FROM held JOIN sizes USING (archive_id) WHERE n < size
)
SELECT archive_id,
    count(*) FILTER (kind = 'meta') AS n_meta_rows,
    count(*) FILTER (kind = 'listed') AS n_listed,
    count(*) FILTER (kind = 'held') AS n_held,
    count(*) FILTER (kind = 'not listed') AS n_not_listed,
    count(*) FILTER (kind = 'not held') AS n_not_held,
    count(*) FILTER (kind = 'case') AS n_respondents,
    count(*) FILTER (kind = 'short') AS n_cut_short
FROM findings
GROUP BY archive_id
