SELECT record_no, n_before // 1000 + 1 AS batch_no, (n_before % 1000 + 1)::INTEGER AS batch_position
FROM (SELECT record_no, row_number() OVER (ORDER BY record_no) - 1 AS n_before FROM txn_feed)
