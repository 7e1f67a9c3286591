WITH loads AS (
    SELECT window_start AS interval_start, window_end AS interval_end FROM {{scheduled_windows}}
)
FROM {{covered_spans}}
