-- uses: scale_candidates
WITH expected AS (
    SELECT archive_id, unnest(['lrscale', 'country', 'weight', 'id']) AS target_var
    FROM (SELECT DISTINCT archive_id FROM scale_candidates)
)
SELECT archive_id, target_var AS role, count(var_name) AS n_candidates,
    string_agg(var_name, ', ' ORDER BY var_pos, var_name) AS candidates,
    CASE count(var_name) WHEN 0 THEN 'absent' WHEN 1 THEN 'single' ELSE 'several' END AS status
FROM expected LEFT JOIN scale_candidates USING (archive_id, target_var)
GROUP BY archive_id, target_var
