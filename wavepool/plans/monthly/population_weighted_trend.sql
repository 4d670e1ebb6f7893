-- uses: clean_interviews
WITH national AS (
    SELECT survey_round, macro_region, country, adults AS population, count(*) AS n,
        sum(placement * positive_weight) / sum(positive_weight) AS country_mean
    FROM clean_interviews JOIN countries USING (country)
    WHERE placement IS NOT NULL AND adults > 0
    GROUP BY ALL
)
SELECT survey_round, macro_region, count(*) AS n_countries, sum(n)::BIGINT AS n_valid,
    sum(population)::BIGINT AS adults, sum(country_mean * population) / sum(population) AS mean
FROM national
GROUP BY survey_round, macro_region
