WITH rejects AS (
    SELECT *, [
        if(regexp_full_match(text, '[+-]?\d{1,3}((_\d{3})+(\.\d+)?|(,\d{3})+\.\d+)'),
           translate(text, ',_', ''), text)
        FOR text IN texts
    ] AS mended
    FROM {{typed_feed}}
    WHERE len(bad_fields) > 0
), raw AS (
    SELECT mended[1] AS step, type, mended[3] AS amount,
        nameorig, mended[5] AS oldbalanceorg, mended[6] AS newbalanceorig,
        namedest, mended[8] AS oldbalancedest, mended[9] AS newbalancedest,
        CASE lower(texts[10]) WHEN 'true' THEN '1' WHEN 'false' THEN '0' ELSE isfraud END AS isfraud
    FROM rejects
)
FROM lake_transactions
UNION ALL BY NAME (
    SELECT typed.* FROM {{typed_fields}} WHERE len(bad_fields) = 0
    EXCEPT
    SELECT * EXCLUDE (created_ts) FROM lake_transactions
)
