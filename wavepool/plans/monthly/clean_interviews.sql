SELECT DISTINCT * EXCLUDE (remark),
    CASE WHEN lr BETWEEN 1 AND 10 THEN lr::DOUBLE END AS placement,
    CASE WHEN isfinite(weight) AND weight <> 0 THEN weight ELSE 1 END AS signed_weight,
    CASE WHEN isfinite(weight) AND weight > 0 THEN weight ELSE 1 END AS positive_weight
FROM interviews
