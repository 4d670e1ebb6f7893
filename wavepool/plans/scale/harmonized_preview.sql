-- uses: harmonize_scale_wide
SELECT (row_number() OVER (ORDER BY archive_id, caseid))::INTEGER AS position, *
FROM harmonize_scale_wide
QUALIFY position <= 50
