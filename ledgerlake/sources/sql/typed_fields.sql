-- The rows of `raw` with their ten fields typed in `typed`, and the failing ones in `bad_fields`.
WITH stripped AS (
    SELECT *, [
        regexp_replace(text, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g')
        FOR text IN [step, type, amount, nameorig, oldbalanceorg, newbalanceorig,
                     namedest, oldbalancedest, newbalancedest, isfraud]
    ] AS texts
    FROM raw
), parsed AS (
    SELECT *,
        if(regexp_full_match(texts[1], '[+-]?[0-9]+'), TRY_CAST(texts[1] AS INTEGER), NULL)
            AS whole,
        [
            if(regexp_full_match(text, '(?i)[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity|nan)'),
               TRY_CAST(text AS DOUBLE), NULL)
            FOR text IN texts
        ] AS numbers
    FROM stripped
), rounded AS (
    SELECT *, [if(isfinite(x), printf('%.8f', x)::DOUBLE + 0, x) FOR x IN numbers] AS money
    FROM parsed
)
SELECT * EXCLUDE (whole, numbers, money),
    {
        step: whole, type: texts[2], amount: money[3],
        origin_id: texts[4], origin_old_balance: money[5], origin_new_balance: money[6],
        destination_id: texts[7], destination_old_balance: money[8],
        destination_new_balance: money[9], fraud: numbers[10] <> 0
    } AS typed,
    list_filter([
        if(step IS NOT NULL AND whole IS NULL, 'step', NULL),
        if(amount IS NOT NULL AND numbers[3] IS NULL, 'amount', NULL),
        if(oldbalanceorg IS NOT NULL AND numbers[5] IS NULL, 'oldbalanceorg', NULL),
        if(newbalanceorig IS NOT NULL AND numbers[6] IS NULL, 'newbalanceorig', NULL),
        if(oldbalancedest IS NOT NULL AND numbers[8] IS NULL, 'oldbalancedest', NULL),
        if(newbalancedest IS NOT NULL AND numbers[9] IS NULL, 'newbalancedest', NULL),
        if(isfraud IS NOT NULL AND numbers[10] IS NULL, 'isfraud', NULL)
    ], lambda name: name IS NOT NULL) AS bad_fields
FROM rounded
