WITH RECURSIVE trust_labels AS (
    SELECT var_label, count(DISTINCT (archive_id, var_name)) AS n_variables
    FROM var_dictionary
    WHERE contains(var_label, 'TRUST') OR contains(var_label, 'RELY')
    GROUP BY var_label
), stems AS (
    SELECT coalesce(string_agg(regexp_escape(pattern), '|' ORDER BY length(pattern) DESC), '') AS any_stem
    FROM label_rules
    WHERE kind = 'stem'
), cleaned AS (
    SELECT var_label, n_variables,
        regexp_replace(lower(var_label), '[:/&-]', '', 'g') AS bare,
        regexp_replace(bare, any_stem, '', 'g') AS subject,
        regexp_replace(subject, '^[[:space:]]+|[[:space:]]+$', '', 'g') AS trimmed,
        replace(replace(trimmed, '  ', ' '), ' ', '_') AS joined,
        regexp_replace(joined, '^[a-z]{1,2}[0-9]{1,2}_[0-9]_', '') AS unnumbered,
        regexp_replace(unnumbered, 'the_|_\(10pscale\)', '', 'g') AS base_name
    FROM (SELECT *, (SELECT any_stem FROM stems) AS any_stem FROM trust_labels)
), rewrites AS (
    SELECT row_number() OVER (ORDER BY rule_no) AS step, pattern,
        replace(coalesce(replacement, ''), '\', '\\') AS text
    FROM label_rules
    WHERE kind = 'rewrite'
), rewritten AS (
    SELECT var_label, 0::BIGINT AS n_done, base_name AS target_var FROM cleaned
    UNION ALL
    SELECT var_label, step, regexp_replace(target_var, pattern, text, 'g')
    FROM rewritten JOIN rewrites ON step = n_done + 1
)
SELECT var_label, base_name, target_var, n_variables
FROM cleaned JOIN rewritten USING (var_label)
WHERE n_done = (SELECT count(*) FROM rewrites)
