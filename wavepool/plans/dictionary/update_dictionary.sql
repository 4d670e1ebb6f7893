-- uses: newest_releases
SELECT archive_id, var_name, var_label, var_pos, false AS is_new FROM var_dictionary
UNION
SELECT archive_id, var_name, var_label, var_pos, true
FROM newest_releases ANTI JOIN var_dictionary USING (archive_id)
