-- uses: merge_crosswalk_edits
WITH codes AS (
    SELECT DISTINCT archive_id, var_name, value_code,
        trim(lower(var_label), ' ') AS question, trim(lower(value_label), ' ') AS answer
    FROM value_labels JOIN var_dictionary USING (archive_id, var_name)
    WHERE var_label IS NOT NULL
), winners AS (
    SELECT question, answer, target_var, target_value, count(*) AS votes,
        (sum(count(*)) OVER (PARTITION BY question, answer))::BIGINT AS all_votes
    FROM codes JOIN merge_crosswalk_edits USING (archive_id, var_name, value_code)
    GROUP BY question, answer, target_var, target_value
    QUALIFY row_number() OVER (
        PARTITION BY question, answer ORDER BY count(*) DESC, target_var, target_value NULLS LAST
    ) = 1
)
SELECT archive_id, var_name, value_code, target_var, target_value, votes, all_votes
FROM (SELECT * FROM codes ANTI JOIN merge_crosswalk_edits USING (archive_id, var_name, value_code))
JOIN winners USING (question, answer)
