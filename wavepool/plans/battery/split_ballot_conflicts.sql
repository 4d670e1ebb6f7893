-- uses: battery_answers
SELECT archive_id, caseid, var, count(*) AS n_sources,
    string_agg(var_name || '=' || value_code, ', ' ORDER BY var_name) AS sources,
    count(DISTINCT number) > 1 AS conflict
FROM battery_answers
WHERE var <> 'country'
GROUP BY archive_id, caseid, var
HAVING count(*) > 1
