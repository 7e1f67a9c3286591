WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, id, is_item,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id AS id, false AS is_item, text FROM documents
          UNION ALL SELECT item_id, true, text FROM benchmark)
), windows AS (
    SELECT id AS item_id, least(len(words), 10) AS width,
           unnest([array_to_string(words[s : s + 9], ' ')
                   FOR s IN generate_series(1, greatest(1, len(words) - 9))]) AS phrase
    FROM texts WHERE is_item AND len(words) > 0
), following AS (
    SELECT row_no, start,
           list(word) OVER (PARTITION BY row_no ORDER BY start ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING)
               AS words
    FROM (SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS start
          FROM texts WHERE NOT is_item)
), phrases AS (
    SELECT row_no, start, array_to_string(words[1 : width], ' ') AS phrase
    FROM following JOIN (SELECT DISTINCT width FROM windows) ON width <= len(words)
), hits AS (
    SELECT row_no, count(DISTINCT word_no) AS n_hit, count(DISTINCT item_id) AS n_items,
           array_to_string(list_sort(list_distinct(list(item_id::VARCHAR))), ',') AS item_ids
    FROM (SELECT row_no, item_id, unnest(range(start, start + width)) AS word_no
          FROM phrases JOIN windows USING (phrase))
    GROUP BY row_no
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit,
       coalesce(hits.n_items, 0) AS n_items, sha256(coalesce(item_ids, '')) AS items_sha256,
       hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (row_no) WHERE NOT is_item
