WITH legs AS (FROM {{timed_transfers}})
SELECT ab.origin_id AS account_a, bc.origin_id AS account_b, ca.origin_id AS account_c,
    min(ab.step) AS first_step, first(ca.step ORDER BY ab.step, ca.step) AS last_step
FROM legs AS ab
JOIN legs AS bc ON bc.origin_id = ab.destination_id AND bc.step >= ab.step
JOIN legs AS ca ON ca.origin_id = bc.destination_id AND ca.step >= bc.step
WHERE ca.destination_id = ab.origin_id AND ca.step::BIGINT - ab.step <= 24
GROUP BY ALL
