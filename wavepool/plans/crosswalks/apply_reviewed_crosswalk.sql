-- uses: recoded_responses
WITH targets AS (
    SELECT archive_id, caseid, target_var, count(*) FILTER (status = 'unmapped') AS n,
        CASE WHEN count(DISTINCT target_value) = 1 THEN min(target_value) END AS value
    FROM recoded_responses
    GROUP BY archive_id, caseid, target_var
)
SELECT archive_id, caseid,
    max(value) FILTER (target_var = 'sex') AS sex,
    max(value) FILTER (target_var = 'education') AS education,
    max(value) FILTER (target_var = 'settlement') AS settlement,
    sum(n)::BIGINT AS n_unmapped
FROM targets
GROUP BY archive_id, caseid
