-- uses: harmonize_scale_wide, country_cohort
SELECT h.*, c.countryn
FROM harmonize_scale_wide h JOIN country_cohort c ON h.country IS NOT DISTINCT FROM c.country
WHERE in_cohort
