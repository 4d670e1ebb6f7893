SELECT DISTINCT archive_id, var_name, var_label, var_pos, release_no
FROM dictionary_updates
QUALIFY release_no = max(release_no) OVER (PARTITION BY archive_id)
