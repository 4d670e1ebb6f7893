-- uses: parse_codebook_entries
SELECT archive_id, var_name, sum(n)::BIGINT AS n_total,
    coalesce(sum(n) FILTER (form = 'system_missing'), 0)::BIGINT AS n_system,
    coalesce(sum(n) FILTER (regexp_matches(value_label, 'know|DK|NA|Inap')), 0)::BIGINT AS n_declared,
    (n_system + n_declared) / nullif(n_total, 0) AS missing_share
FROM parse_codebook_entries
WHERE form <> 'unparsed' AND n IS NOT NULL
GROUP BY archive_id, var_name
