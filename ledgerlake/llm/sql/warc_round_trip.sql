WITH payloads AS (
    SELECT page_id, url, coalesce(html, '') AS payload FROM pages
), ranked AS (
    SELECT *, first_value(page_id) OVER copies AS first_id,
           strlen(payload) >= 100 AND row_number() OVER copies > 1 AS is_revisit
    FROM payloads
    WINDOW copies AS (PARTITION BY payload ORDER BY page_id NULLS LAST)
)
SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
       if(is_revisit, 'revisit', 'response') AS record_type,
       if(is_revisit, first_id, NULL) AS refers_to
FROM ranked
