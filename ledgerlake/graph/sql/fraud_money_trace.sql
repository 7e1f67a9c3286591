WITH RECURSIVE legs AS (FROM {{timed_transfers}}),
arrivals(account_id, step, hops) USING KEY (account_id, step) AS (
    SELECT DISTINCT destination_id, step, 1 FROM legs WHERE fraud
    UNION ALL
    SELECT DISTINCT destination_id, legs.step, latest.hops + 1
    FROM arrivals AS latest
    JOIN legs ON origin_id = latest.account_id AND legs.step >= latest.step
    ANTI JOIN recurring.arrivals AS known
        ON known.account_id = destination_id AND known.step = legs.step
)
SELECT account_id, min(step) AS first_step, min(hops) AS min_hops FROM arrivals GROUP BY account_id
