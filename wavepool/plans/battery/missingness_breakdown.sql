-- uses: harmonize_battery_long, battery_answers
WITH reasons AS (
    SELECT archive_id, country, var,
        CASE WHEN value IS NOT NULL THEN 'valid'
             WHEN count(DISTINCT number) > 1 THEN 'conflict'
             WHEN bool_or(status = 'missing') THEN 'declared'
             WHEN count(value_code) > 0 THEN 'unmapped'
             ELSE 'system' END AS reason
    FROM harmonize_battery_long LEFT JOIN battery_answers USING (archive_id, caseid, var)
    GROUP BY archive_id, caseid, country, var, value
)
SELECT archive_id, country, var, count(*) AS n,
    count(*) FILTER (reason = 'valid') AS n_valid,
    count(*) FILTER (reason = 'conflict') AS n_conflict,
    count(*) FILTER (reason = 'declared') AS n_declared,
    count(*) FILTER (reason = 'unmapped') AS n_unmapped,
    count(*) FILTER (reason = 'system') AS n_system,
    n_valid = 0 AS not_asked
FROM reasons
GROUP BY archive_id, country, var
