SELECT *, count(*) AS n_copies FROM lake_transactions GROUP BY ALL
