-- uses: target_names_from_labels
SELECT rule_no, pattern, var_label, target_var, count(DISTINCT (archive_id, var_name)) AS n_variables
FROM var_dictionary JOIN target_names_from_labels USING (var_label)
JOIN (SELECT * FROM label_rules WHERE kind = 'exclude') ON regexp_matches(var_label, pattern)
WHERE archive_id >= 'SV3000'
GROUP BY rule_no, pattern, var_label, target_var
