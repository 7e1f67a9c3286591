SELECT *, CASE WHEN step < 169 THEN 169 WHEN step < 349 THEN 349 END AS archive_cutoff
FROM lake_transactions
