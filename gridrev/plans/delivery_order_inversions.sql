-- Per partition, records older than the newest poll time delivered before them.
WITH m AS (
    SELECT *, CASE WHEN json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt END AS j
    FROM (SELECT *, try(decode("value")) AS txt FROM topic_messages)
),
f AS (SELECT topic, "partition", "offset", (CASE WHEN regexp_full_match((CASE WHEN json_type(j, '$.fetched_at') = 'VARCHAR' THEN json_extract_string(j, '$.fetched_at') END), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?(Z|[+-]\d{2}:\d{2})') THEN try_strptime(substr((CASE WHEN json_type(j, '$.fetched_at') = 'VARCHAR' THEN json_extract_string(j, '$.fetched_at') END), 1, 16) || ':' || coalesce(nullif(regexp_extract((CASE WHEN json_type(j, '$.fetched_at') = 'VARCHAR' THEN json_extract_string(j, '$.fetched_at') END), '^.{16}:(\d\d)', 1), ''), '00') || '.' || rpad(regexp_extract((CASE WHEN json_type(j, '$.fetched_at') = 'VARCHAR' THEN json_extract_string(j, '$.fetched_at') END), '^.{19}\.(\d+)', 1), 6, '0') || replace(regexp_extract((CASE WHEN json_type(j, '$.fetched_at') = 'VARCHAR' THEN json_extract_string(j, '$.fetched_at') END), '(Z|[+-]\d\d:\d\d)$', 1), 'Z', '+00:00'), '%Y-%m-%dT%H:%M:%S.%f%z') AT TIME ZONE 'UTC' END) AS ft FROM m WHERE j IS NOT NULL),
r AS (
    SELECT *, max(ft) OVER (PARTITION BY topic, "partition" ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
    FROM f WHERE ft IS NOT NULL
)
SELECT topic, "partition", count(*) AS records, count(*) FILTER (WHERE ft < before) AS inversions,
    coalesce(max((epoch_us(before) - epoch_us(ft)) / 1000000.0) FILTER (WHERE ft < before), 0.0) AS max_lag_seconds
FROM r GROUP BY 1, 2
