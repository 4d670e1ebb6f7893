WITH words AS (
    SELECT unnest(regexp_extract_all(lower(var_label), '\pL+')) AS word
    FROM (SELECT DISTINCT * FROM var_dictionary)
)
SELECT word, count(*) AS n, (row_number() OVER (ORDER BY count(*) DESC, word))::INTEGER AS position
FROM words
WHERE word NOT IN (SELECT pattern FROM label_rules WHERE kind = 'stop')
GROUP BY word
QUALIFY position <= 200
