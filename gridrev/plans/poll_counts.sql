-- Per poll, elements returned and readings published.
WITH p AS (
    SELECT *, CASE WHEN http_status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
                    AND json_type(body, '$.data') = 'ARRAY' THEN json_extract(body, '$.data[*]') END AS elems
    FROM poll_payloads
)
SELECT poll_id, scope, fetched_at AT TIME ZONE 'UTC' AS fetched_at, http_status,
    CAST(coalesce(len(elems), 0) AS INTEGER) AS element_count,
    CAST(coalesce(len(list_filter(elems, lambda e: json_type(e, '$.from') = 'VARCHAR' AND json_type(e, '$.to') = 'VARCHAR')), 0) AS INTEGER) AS event_count
FROM p
