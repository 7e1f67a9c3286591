WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY run_id, outcome ORDER BY attempt_id) AS outcome_no
    FROM load_attempts
)
SELECT run_id, interval_start, interval_end, count(*) AS n_attempts,
    count(*) FILTER (outcome = 'error') AS n_errors,
    count(*) FILTER (outcome = 'error' AND outcome_no % 5 = 0) AS n_logged,
    CASE WHEN bool_or(outcome = 'ok') THEN 'done'
         WHEN last(outcome ORDER BY attempt_id) IS NULL THEN 'stopped'
         ELSE 'failing' END AS state,
    last(string_split(error_text, chr(10))[1] ORDER BY attempt_id)
        FILTER (outcome = 'error') AS last_error
FROM numbered
GROUP BY run_id, interval_start, interval_end
