SELECT record_no, step, type, amount, nameorig, oldbalanceorg, newbalanceorig,
    namedest, oldbalancedest, newbalancedest, isfraud, bad_fields
FROM {{typed_feed}}
WHERE len(bad_fields) > 0
