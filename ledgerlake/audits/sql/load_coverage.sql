WITH loads AS (FROM load_attempts WHERE outcome = 'ok')
FROM {{covered_spans}}
