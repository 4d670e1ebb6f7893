-- uses: cohort_respondents
SELECT archive_id, year, wave, mid_survey, country, countryn,
    count(*) AS n, count(lrscale) AS n_valid, avg(lrscale * weight_cal) AS mean,
    stddev_samp(lrscale) / sqrt(count(*)) AS se,
    mean - 1.96 * se AS ci_low, mean + 1.96 * se AS ci_high
FROM cohort_respondents
GROUP BY archive_id, year, wave, mid_survey, country, countryn
