WITH pieces AS (
    SELECT DISTINCT archive_id, wave, timeframe,
        TRY_CAST(regexp_extract(timeframe, '[0-9]{4}') AS INTEGER) AS year,
        string_split(regexp_replace(timeframe, '[0-9[:space:]]', '', 'g'), '-') AS names,
        ['January', 'February', 'March', 'April', 'May', 'June', 'July', 'August',
         'September', 'October', 'November', 'December'] AS calendar
    FROM survey_waves
), months AS (
    SELECT *, list_position(calendar, names[1]) AS first_month,
        coalesce(list_position(calendar, names[2]), first_month) AS last_month
    FROM pieces
)
SELECT archive_id, wave, timeframe, year,
    make_date(year, first_month, 1) AS start_date,
    make_date(year + (last_month < first_month)::INTEGER, last_month, 28) AS end_date,
    start_date + ((end_date - start_date) // 2)::INTEGER AS mid_survey
FROM months
