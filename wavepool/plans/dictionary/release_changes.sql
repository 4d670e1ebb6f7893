WITH listed AS (SELECT DISTINCT archive_id, release_no, var_name, var_label FROM dictionary_updates),
steps AS (
    SELECT *, lag(release_no) OVER (PARTITION BY archive_id ORDER BY release_no) AS previous_release
    FROM (SELECT DISTINCT archive_id, release_no FROM listed)
    QUALIFY previous_release IS NOT NULL
), newer AS (
    SELECT steps.*, var_name, var_label AS new_label, true AS in_newer
    FROM steps JOIN listed USING (archive_id, release_no)
), older AS (
    SELECT s.*, var_name, var_label AS old_label, true AS in_older
    FROM steps s JOIN listed l ON l.archive_id = s.archive_id AND l.release_no = s.previous_release
)
SELECT archive_id, release_no, var_name, previous_release,
    CASE WHEN in_older IS NULL THEN 'added' WHEN in_newer IS NULL THEN 'removed'
         ELSE 'relabelled' END AS change,
    old_label, new_label
FROM newer FULL JOIN older USING (archive_id, release_no, previous_release, var_name)
WHERE in_older IS NULL OR in_newer IS NULL OR old_label IS DISTINCT FROM new_label
