SELECT step, type, amount, origin_id, destination_id, origin_old_balance, origin_new_balance,
    if(type = 'CASH_IN', origin_old_balance + amount, origin_old_balance - amount)
        AS expected_balance
FROM lake_transactions
WHERE type IN ('CASH_IN', 'CASH_OUT', 'DEBIT', 'PAYMENT', 'TRANSFER')
    AND isfinite(amount) AND isfinite(origin_old_balance) AND isfinite(origin_new_balance)
    AND abs(origin_new_balance - expected_balance) > 0.005
