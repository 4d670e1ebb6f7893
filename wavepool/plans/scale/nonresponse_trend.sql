-- uses: cohort_respondents
SELECT archive_id, year, wave, mid_survey, country, countryn,
    count(*) AS n, count(*) - count(lrscale) AS n_missing,
    coalesce(sum(weight_cal) FILTER (lrscale IS NULL), 0) / sum(weight_cal) AS missing_share
FROM cohort_respondents
GROUP BY ALL
HAVING count(lrscale) > 0
