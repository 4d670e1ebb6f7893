-- uses: harmonize_scale_wide, clean_interviews, calibrate_weights
SELECT 'archive' AS source, archive_id AS survey, caseid AS case_no, year, country,
    NULL::VARCHAR AS survey_mode, lrscale, weight_cal
FROM harmonize_scale_wide
UNION ALL
SELECT 'feed', i.survey_round::VARCHAR, interview_id, i.survey_round // 100, i.country,
    survey_mode, placement, weight_cal
FROM clean_interviews i JOIN calibrate_weights USING (interview_id)
