WITH raw AS (
    SELECT file_id,
        fields[list_position(names, 'step')] AS step,
        fields[list_position(names, 'type')] AS type,
        fields[list_position(names, 'amount')] AS amount,
        fields[list_position(names, 'nameOrig')] AS nameorig,
        fields[list_position(names, 'oldbalanceOrg')] AS oldbalanceorg,
        fields[list_position(names, 'newbalanceOrig')] AS newbalanceorig,
        fields[list_position(names, 'nameDest')] AS namedest,
        fields[list_position(names, 'oldbalanceDest')] AS oldbalancedest,
        fields[list_position(names, 'newbalanceDest')] AS newbalancedest,
        fields[list_position(names, 'isFraud')] AS isfraud
    FROM {{csv_data_lines}}
)
SELECT file_id, typed.* FROM {{typed_fields}} WHERE len(bad_fields) = 0
