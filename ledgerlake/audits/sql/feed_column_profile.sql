WITH names AS (
    SELECT *
    FROM unnest(['step', 'type', 'amount', 'nameorig', 'oldbalanceorg', 'newbalanceorig',
                 'namedest', 'oldbalancedest', 'newbalancedest', 'isfraud'])
        WITH ORDINALITY AS t(column_name, place)
), cells AS (
    SELECT unnest(range(1, 11)) AS place, unnest(texts) AS stripped, bad_fields,
        unnest([step, type, amount, nameorig, oldbalanceorg, newbalanceorig, namedest,
                oldbalancedest, newbalancedest, isfraud]) AS text
    FROM {{typed_feed}}
)
SELECT column_name, count(cells.place) - count(text) AS n_null,
    count(*) FILTER (stripped = '') AS n_blank,
    count(*) FILTER (stripped <> '' AND stripped <> text) AS n_padded,
    count(*) FILTER (column_name IN bad_fields) AS n_bad,
    count(DISTINCT text) AS n_distinct, max(length(text))::INTEGER AS max_length
FROM names LEFT JOIN cells USING (place)
GROUP BY column_name
