-- uses: battery_answers, fieldwork_dates
WITH respondents AS (
    SELECT archive_id, caseid, max(value_code) FILTER (var = 'country') AS country
    FROM battery_answers
    GROUP BY archive_id, caseid
), items AS (
    SELECT DISTINCT archive_id, var FROM battery_answers WHERE var <> 'country'
), merged AS (
    SELECT archive_id, caseid, var, CASE WHEN count(DISTINCT number) = 1 THEN min(number) END AS value
    FROM battery_answers
    GROUP BY archive_id, caseid, var
)
SELECT archive_id, caseid, country, var, value, year, wave
FROM respondents JOIN items USING (archive_id)
LEFT JOIN merged USING (archive_id, caseid, var)
LEFT JOIN fieldwork_dates USING (archive_id)
