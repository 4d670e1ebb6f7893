WITH named AS MATERIALIZED (
    SELECT file_path, content, unnest(regexp_extract(
        file_path, '^([^/]+)/([^/]+)_v([0-9]{1,9}-[0-9]{1,9}-[0-9]{1,9})\.(dta|csv)$',
        ['archive_id', 'stem', 'version', 'format']
    ))
    FROM wave_files
)
SELECT archive_id, file_path, format, version, octet_length(content) AS n_bytes,
    count(*) OVER (PARTITION BY archive_id) AS n_versions
FROM named
WHERE archive_id = stem AND archive_id <> ''
QUALIFY row_number() OVER (
    PARTITION BY archive_id ORDER BY string_split(version, '-')::INTEGER[] DESC, file_path DESC
) = 1
