SELECT record_no, typed.amount, typed.origin_old_balance, typed.origin_new_balance,
    typed.destination_old_balance, typed.destination_new_balance,
    NOT list_has_all(['step', 'isfraud'], bad_fields) AS is_bad
FROM {{typed_feed}}
