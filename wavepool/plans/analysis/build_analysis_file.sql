-- uses: harmonize_scale_wide, harmonize_battery_long, respondent_trust_index, apply_reviewed_crosswalk
-- uses: respondent_roles, fieldwork_dates
WITH placed AS (SELECT archive_id, caseid, lrscale FROM harmonize_scale_wide),
counted AS (SELECT archive_id, caseid, count(value) AS n FROM harmonize_battery_long GROUP BY ALL),
indexed AS (SELECT archive_id, caseid, trust_index FROM respondent_trust_index),
everyone AS (SELECT * FROM placed FULL JOIN counted USING (archive_id, caseid))
SELECT archive_id, caseid, country, year, wave, mid_survey, weight,
    weight / nullif(avg(weight) OVER (PARTITION BY archive_id, country), 0) AS weight_cal,
    lrscale, coalesce(n, 0) AS n_trust, trust_index, sex, education, settlement
FROM everyone JOIN respondent_roles USING (archive_id, caseid)
LEFT JOIN indexed USING (archive_id, caseid)
LEFT JOIN apply_reviewed_crosswalk USING (archive_id, caseid)
LEFT JOIN fieldwork_dates USING (archive_id)
