-- Every file with the names in its header, and whether those will do.
WITH headers AS (
    SELECT file_id, coalesce(any_value(fields) FILTER (line_no = 1), []) AS names,
        ['step', 'type', 'amount', 'nameOrig', 'oldbalanceOrg', 'newbalanceOrig',
         'nameDest', 'oldbalanceDest', 'newbalanceDest', 'isFraud'] AS required
    FROM {{csv_fields}}
    GROUP BY file_id
), ranged AS (
    SELECT *, list_position(names, 'step') AS low, list_position(names, 'isFraud') AS high
    FROM headers
)
SELECT file_id, names, low, high,
    list_sort([name FOR name IN required IF list_position(names, name) IS NULL]) AS missing_columns,
    len([name FOR name IN names IF name IN required]) = 10
        AND coalesce(list_has_all(names[low:high], required), false) AS accepted
FROM ranged
