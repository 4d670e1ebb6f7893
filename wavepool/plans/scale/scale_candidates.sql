WITH variables AS (SELECT DISTINCT * FROM var_dictionary),
questions AS (
    SELECT * FROM variables WHERE var_label = 'LEFT-RIGHT PLACEMENT' AND archive_id <> 'SV5460'
), others AS (SELECT * FROM variables SEMI JOIN questions USING (archive_id))
SELECT *, 'lrscale' AS target_var FROM questions
UNION ALL
SELECT *, 'country' FROM others WHERE contains(var_label, 'ISO ')
UNION ALL
SELECT *, 'weight' FROM others WHERE var_label IN (SELECT pattern FROM label_rules WHERE kind = 'weight')
UNION ALL
SELECT *, 'id'
FROM others SEMI JOIN (SELECT pattern FROM label_rules WHERE kind = 'id')
    ON regexp_matches(var_label, pattern, 'i')
WHERE regexp_matches(var_name, '^(v|uniqid|unique_id)', 'i')
    OR (archive_id = 'SV6870' AND var_name = 'caseid')
