-- uses: target_names_from_labels
WITH names AS (
    SELECT var_label, target_var
    FROM target_names_from_labels
    ANTI JOIN (SELECT pattern FROM label_rules WHERE kind = 'exclude') ON regexp_matches(var_label, pattern)
    WHERE target_var NOT IN ('', 'country')
), items AS (
    SELECT DISTINCT archive_id, var_name, var_label, var_pos, target_var
    FROM var_dictionary JOIN names USING (var_label)
    WHERE archive_id >= 'SV3000'
)
SELECT * FROM items
UNION ALL
SELECT archive_id, var_name, var_label, var_pos, 'country'
FROM var_dictionary SEMI JOIN items USING (archive_id)
WHERE contains(var_label, 'ISO ')
QUALIFY row_number() OVER (PARTITION BY archive_id ORDER BY var_pos, var_name) = 1
