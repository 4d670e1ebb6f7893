WITH cut AS (
    SELECT DISTINCT *, strpos(entry, '.[') AS bracket_at, strpos(entry, '.') AS dot_at,
        substr(entry, bracket_at + 2) AS rest
    FROM codebook_lines
), formed AS (
    SELECT *,
        CASE WHEN bracket_at > 1 AND regexp_matches(rest, '^[^ \]]+\]( |$)') THEN 'labelled'
             WHEN regexp_matches(entry, '[ \[\]]') THEN 'unparsed'
             WHEN ends_with(entry, '.NA') AND length(entry) > 3 THEN 'system_missing'
             WHEN dot_at > 1 AND dot_at < length(entry) THEN 'plain'
             ELSE 'unparsed' END AS form
    FROM cut
)
SELECT line_id, archive_id, form,
    CASE form WHEN 'labelled' THEN left(entry, bracket_at - 1)
              WHEN 'system_missing' THEN left(entry, -3)
              WHEN 'plain' THEN left(entry, dot_at - 1) END AS var_name,
    CASE form WHEN 'labelled' THEN split_part(rest, ']', 1)
              WHEN 'plain' THEN substr(entry, dot_at + 1) END AS value_code,
    CASE form WHEN 'labelled' THEN nullif(substr(rest, strpos(rest, ']') + 2), '') END AS value_label,
    n
FROM formed
