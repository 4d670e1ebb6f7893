-- uses: battery_answers, harmonize_battery_long
WITH recoded AS (
    SELECT archive_id, caseid, var,
        CASE WHEN status = 'missing' THEN NULL
             WHEN archive_id IN ('SV5140', 'SV5620') AND regexp_full_match(value_code, '[1-9]|10')
                 THEN if(value_code IN ('1', '2', '3', '4', '5'), 0, 1)
             WHEN archive_id IN ('SV3580', 'SV7120') AND regexp_full_match(value_code, '[1-4]')
                 THEN if(value_code IN ('1', '2'), 1, 0)
             WHEN archive_id = 'SV7120' AND regexp_full_match(value_code, '-?[0-9]+(\.[0-9]+)?')
                 THEN value_code::DOUBLE
             ELSE number END AS number
    FROM (
        -- In a wave with a mapping of its own, only a label or a marker makes code 3 missing.
        SELECT * REPLACE (
            if(regexp_matches(concat(value_code, ' ', value_label), 'know|DK|NA|Inap'), 'missing', '') AS status
        )
        FROM battery_answers LEFT JOIN value_labels USING (archive_id, var_name, value_code)
    )
), merged AS (
    SELECT archive_id, caseid, var, min(number) AS answer
    FROM recoded
    GROUP BY ALL
    HAVING count(DISTINCT number) = 1 AND answer IN (0, 1)
)
SELECT country, countryn, year, var, count(DISTINCT archive_id) AS n_waves, count(*) AS n,
    count(answer) AS n_valid, avg(answer) AS share
FROM harmonize_battery_long JOIN countries USING (country)
LEFT JOIN merged USING (archive_id, caseid, var)
WHERE macro_region = 'east' AND year >= 2004
    AND var IN ('national_parliament', 'national_government', 'political_parties', 'courts')
GROUP BY ALL
