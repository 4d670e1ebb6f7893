WITH wordings AS (
    SELECT DISTINCT array_to_string(regexp_extract_all(lower(var_label), '[\pL0-9]+'), ' ') AS wording
    FROM var_dictionary
), words AS (
    SELECT wording, len(word_set) AS size, unnest(word_set) AS word
    FROM (SELECT wording, list_distinct(string_split(wording, ' ')) AS word_set FROM wordings)
    WHERE wording <> ''
), shared AS (
    SELECT a.wording AS wording_a, b.wording AS wording_b, count(*) AS n_shared,
        a.size + b.size - count(*) AS n_either
    FROM words a JOIN words b ON a.word = b.word AND a.wording < b.wording
    GROUP BY a.wording, b.wording, a.size, b.size
)
SELECT wording_a, wording_b, n_shared / n_either AS similarity
FROM shared
WHERE 5 * n_shared >= 4 * n_either
