WITH latest AS (FROM {{dedup_keep_last}}), changes AS (FROM {{merge_change_log}}),
counts AS (
    SELECT (SELECT count(*) FROM latest) AS n_source,
        (SELECT count(*) FROM lake_transactions SEMI JOIN latest
            USING (step, origin_id, destination_id)) AS n_updated,
        count(*) FILTER (change_kind = 'update') AS n_changed,
        (SELECT count(*) FROM lake_transactions ANTI JOIN latest
            USING (step, origin_id, destination_id)) AS n_untouched,
        count(*) FILTER (change_kind = 'insert') AS n_inserted,
        count(*) FILTER (step IS NULL OR origin_id IS NULL OR destination_id IS NULL) AS n_null_key
    FROM changes
)
SELECT *, n_updated + n_untouched + n_inserted AS n_after FROM counts
