-- uses: clean_interviews
WITH labelled AS (
    SELECT survey_round, country, placement, positive_weight AS w,
        CASE sex WHEN 1 THEN 'male' WHEN 2 THEN 'female' ELSE 'unknown' END AS sex_group,
        CASE education WHEN 1 THEN 'low' WHEN 2 THEN 'middle' WHEN 3 THEN 'high' ELSE 'unknown' END
            AS education_group
    FROM clean_interviews
)
SELECT survey_round, country, coalesce(sex_group, 'all') AS sex,
    coalesce(education_group, 'all') AS education, count(*) AS n, count(placement) AS n_valid,
    sum(placement * w) / sum(w) FILTER (placement IS NOT NULL) AS mean,
    coalesce(sum(w) FILTER (placement IS NULL), 0) / sum(w) AS missing_share
FROM labelled
GROUP BY survey_round, country, CUBE (sex_group, education_group)
