-- uses: scale_candidates
SELECT archive_id, var_name, var_label, var_pos, target_var
FROM scale_candidates
QUALIFY target_var = 'lrscale'
    OR row_number() OVER (PARTITION BY archive_id, target_var ORDER BY var_pos, var_name) = 1
