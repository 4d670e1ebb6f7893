-- uses: scale_trend
WITH waves AS (
    SELECT wave, ceil(7 * row_number() OVER (ORDER BY wave) / count(*) OVER ()) AS bucket
    FROM (SELECT DISTINCT wave FROM scale_trend WHERE wave IS NOT NULL)
), lines AS (
    SELECT bucket, count(*) AS n, string_agg(wave, ', ' ORDER BY wave) AS line FROM waves GROUP BY bucket
)
SELECT coalesce(sum(n), 0)::BIGINT AS n_waves, string_agg(line, chr(10) ORDER BY bucket) AS listing
FROM lines
