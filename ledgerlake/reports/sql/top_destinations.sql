WITH destinations AS (
    SELECT day_no, destination_id, count(*) AS n_rows, count(DISTINCT origin_id) AS n_origins,
        coalesce(sum(finite_amount), 0) AS total_amount
    FROM {{dated_lake}}
    WHERE step IS NOT NULL AND destination_id IS NOT NULL
    GROUP BY ALL
)
SELECT day_no,
    (row_number() OVER (PARTITION BY day_no ORDER BY n_rows DESC, destination_id))::INTEGER
        AS place,
    * EXCLUDE (day_no), n_rows / sum(n_rows) OVER (PARTITION BY day_no) AS day_share
FROM destinations
QUALIFY place <= 10
