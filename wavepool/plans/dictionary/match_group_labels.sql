-- DuckDB counts edits in bytes, so each pair of labels is first spelled in one-byte characters.
WITH sought AS (
    SELECT archive_id, var_label AS group_label FROM var_groups WHERE var_label IS NOT NULL
    EXCEPT SELECT archive_id, var_label FROM var_dictionary
), pairs AS (
    SELECT *, lower(group_label) AS a, lower(var_label) AS b,
        array_to_string(list_distinct(string_split(a || b, '')), '') AS alphabet,
        array_to_string([chr(code::INTEGER) FOR code IN range(1, 128)], '') AS one_byte
    FROM sought JOIN var_dictionary USING (archive_id)
    WHERE var_label IS NOT NULL
), closest AS (
    SELECT *, levenshtein(translate(a, alphabet, one_byte), translate(b, alphabet, one_byte)) AS edits
    FROM pairs
    WHERE edits <= 6
    QUALIFY row_number() OVER (PARTITION BY archive_id, group_label ORDER BY edits, var_pos, var_name) = 1
)
SELECT archive_id, group_label, var_name, var_label, edits::INTEGER AS distance
FROM sought LEFT JOIN closest USING (archive_id, group_label)
