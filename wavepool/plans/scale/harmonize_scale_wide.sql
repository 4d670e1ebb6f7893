-- uses: select_scale_variables, fieldwork_dates
WITH answers AS (
    SELECT *, CASE WHEN regexp_full_match(value_code, '-?[0-9]+(\.[0-9]+)?')
                   THEN value_code::DOUBLE END AS number
    FROM responses JOIN select_scale_variables USING (archive_id, var_name)
), respondents AS (
    SELECT archive_id, caseid,
        max(TRY_CAST(value_code AS BIGINT))
            FILTER (target_var = 'id' AND regexp_full_match(value_code, '[0-9]+')) AS id,
        coalesce(nullif(max(number) FILTER (target_var = 'weight'), 0), 1) AS weight,
        max(value_code) FILTER (target_var = 'country') AS country,
        list(DISTINCT number) FILTER (target_var = 'lrscale' AND number BETWEEN 1 AND 10) AS placements
    FROM answers
    GROUP BY archive_id, caseid
    HAVING count(value_code) FILTER (target_var IN ('country', 'lrscale')) > 0
)
SELECT archive_id, caseid, id, weight, country,
    CASE WHEN len(placements) = 1 THEN placements[1] END AS lrscale,
    year, wave, mid_survey, timeframe,
    weight / nullif(avg(weight) OVER (PARTITION BY archive_id, country), 0) AS weight_cal
FROM respondents LEFT JOIN fieldwork_dates USING (archive_id)
