SELECT archive_id, var_name, value_code, target_var, target_value,
    if(target_value IS NULL, 'missing', 'mapped') AS status, edit_id
FROM crosswalk_edits
QUALIFY NOT withdrawn AND row_number() OVER (
    PARTITION BY archive_id, var_name, value_code ORDER BY edited_at DESC, edit_id DESC
) = 1
