-- Every request with its bounds, each null unless it is a real time in the one accepted form.
WITH parsed AS (
    SELECT *, [
        if(regexp_full_match(text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
               AND text >= '0001',
           TRY_CAST(text AS TIMESTAMP), NULL)
        FOR text IN [fetch_start, fetch_end]
    ] AS bounds
    FROM load_requests
)
SELECT *, bounds[1] AS window_start, bounds[2] AS window_end FROM parsed
