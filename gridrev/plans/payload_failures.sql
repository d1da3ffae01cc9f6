-- Per series, poll day and outcome, the number of polls.
WITH o AS (
    SELECT scope, CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS poll_date,
        CASE
            WHEN http_status IS NULL THEN 'no_response'
            WHEN http_status <> 200 THEN 'http_error'
            WHEN body IS NULL OR NOT json_valid(body) OR json_type(body) <> 'OBJECT' THEN 'not_json'
            WHEN coalesce(json_type(body, '$.data'), '') <> 'ARRAY' OR json_array_length(body, '$.data') = 0 THEN 'no_data'
            WHEN list_bool_or(list_transform(json_extract(body, '$.data[*]'),
                    lambda e: coalesce(json_type(e, '$.from'), '') <> 'VARCHAR' OR coalesce(json_type(e, '$.to'), '') <> 'VARCHAR'))
                THEN 'partial'
            ELSE 'ok'
        END AS outcome
    FROM poll_payloads
)
SELECT scope, poll_date, outcome, count(*) AS polls FROM o GROUP BY 1, 2, 3
