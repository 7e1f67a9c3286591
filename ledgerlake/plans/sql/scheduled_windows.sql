-- The window of each scheduled run.
SELECT request_id,
    date_trunc('second', timezone('Asia/Jerusalem', timezone('UTC', requested_utc))) AS window_end,
    window_end - INTERVAL 4 HOUR AS window_start
FROM load_requests
WHERE kind = 'scheduled' AND method = 'load_transactions'
