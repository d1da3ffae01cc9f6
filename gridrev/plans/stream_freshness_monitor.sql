-- Per series, newest poll and broker times and the largest delivery delay.
WITH m AS (
    SELECT *, CASE WHEN json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt END AS j
    FROM (SELECT *, try(decode("value")) AS txt FROM topic_messages)
), m2 AS (SELECT *, (CASE WHEN json_type(j, '$.scope') = 'VARCHAR' THEN json_extract_string(j, '$.scope') END) AS sc, (CASE WHEN regexp_full_match((CASE WHEN json_type(j, '$.fetched_at') = 'VARCHAR' THEN json_extract_string(j, '$.fetched_at') END), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?(Z|[+-]\d{2}:\d{2})') THEN try_strptime(substr((CASE WHEN json_type(j, '$.fetched_at') = 'VARCHAR' THEN json_extract_string(j, '$.fetched_at') END), 1, 16) || ':' || coalesce(nullif(regexp_extract((CASE WHEN json_type(j, '$.fetched_at') = 'VARCHAR' THEN json_extract_string(j, '$.fetched_at') END), '^.{16}:(\d\d)', 1), ''), '00') || '.' || rpad(regexp_extract((CASE WHEN json_type(j, '$.fetched_at') = 'VARCHAR' THEN json_extract_string(j, '$.fetched_at') END), '^.{19}\.(\d+)', 1), 6, '0') || replace(regexp_extract((CASE WHEN json_type(j, '$.fetched_at') = 'VARCHAR' THEN json_extract_string(j, '$.fetched_at') END), '(Z|[+-]\d\d:\d\d)$', 1), 'Z', '+00:00'), '%Y-%m-%dT%H:%M:%S.%f%z') AT TIME ZONE 'UTC' END) AS ft FROM m)
SELECT sc AS scope, count(*) AS records, max(ft) AS latest_fetched_at, max("timestamp") AT TIME ZONE 'UTC' AS latest_broker_at,
    max((epoch_us("timestamp") - epoch_us(ft)) / 1000000.0) AS max_delay_seconds
FROM m2 WHERE sc IS NOT NULL AND ft IS NOT NULL GROUP BY 1
