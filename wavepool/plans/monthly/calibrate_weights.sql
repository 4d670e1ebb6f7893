-- uses: clean_interviews
SELECT interview_id, survey_round, country, signed_weight AS weight,
    i.weight IS DISTINCT FROM signed_weight AS imputed,
    signed_weight / nullif(avg(signed_weight) OVER (PARTITION BY survey_round, country), 0) AS weight_cal
FROM clean_interviews i
