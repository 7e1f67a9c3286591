SELECT type, count(*) FILTER (fraud AND alarmed) AS n_caught,
    count(*) FILTER (fraud AND NOT alarmed) AS n_missed,
    count(*) FILTER (NOT fraud AND alarmed) AS n_false_alarms,
    count(*) FILTER (NOT fraud AND NOT alarmed) AS n_quiet,
    n_caught / nullif(n_caught + n_false_alarms, 0) AS alarm_precision,
    n_caught / nullif(n_caught + n_missed, 0) AS alarm_recall
FROM (SELECT *, flagged IS NOT DISTINCT FROM '1' AS alarmed FROM {{feed_records}})
WHERE fraud IS NOT NULL
GROUP BY type
