-- uses: clean_interviews
WITH codes AS (
    SELECT interview_id, survey_round, country,
        unnest(['parliament', 'government', 'parties', 'courts', 'police', 'press']) AS var,
        unnest([trust_parliament, trust_government, trust_parties, trust_courts, trust_police, trust_press])
            AS code
    FROM clean_interviews
)
SELECT *, CASE code WHEN 1 THEN 1 WHEN 2 THEN 0 END AS value,
    CASE WHEN code IN (1, 2) THEN 'mapped' WHEN code IN (3, 9) THEN 'missing'
         WHEN code IS NULL THEN 'system_missing' ELSE 'unmapped' END AS status
FROM codes
QUALIFY count(code) OVER (PARTITION BY survey_round, var) > 0
