-- uses: newest_releases
SELECT * FROM newest_releases
UNION
SELECT archive_id, var_name, var_label, var_pos, NULL
FROM var_dictionary ANTI JOIN dictionary_updates USING (archive_id)
