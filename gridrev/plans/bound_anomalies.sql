-- Windows whose parsed bounds are not an aligned half hour.
WITH b AS (
    SELECT event_id, from_ts, to_ts, (CASE WHEN regexp_full_match(from_ts, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?(Z|[+-]\d{2}:\d{2})') THEN try_strptime(substr(from_ts, 1, 16) || ':' || coalesce(nullif(regexp_extract(from_ts, '^.{16}:(\d\d)', 1), ''), '00') || '.' || rpad(regexp_extract(from_ts, '^.{19}\.(\d+)', 1), 6, '0') || replace(regexp_extract(from_ts, '(Z|[+-]\d\d:\d\d)$', 1), 'Z', '+00:00'), '%Y-%m-%dT%H:%M:%S.%f%z') AT TIME ZONE 'UTC' END) AS ws, (CASE WHEN regexp_full_match(to_ts, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?(Z|[+-]\d{2}:\d{2})') THEN try_strptime(substr(to_ts, 1, 16) || ':' || coalesce(nullif(regexp_extract(to_ts, '^.{16}:(\d\d)', 1), ''), '00') || '.' || rpad(regexp_extract(to_ts, '^.{19}\.(\d+)', 1), 6, '0') || replace(regexp_extract(to_ts, '(Z|[+-]\d\d:\d\d)$', 1), 'Z', '+00:00'), '%Y-%m-%dT%H:%M:%S.%f%z') AT TIME ZONE 'UTC' END) AS we
    FROM bronze_readings WHERE event_id IS NOT NULL
)
SELECT event_id, from_ts, to_ts, any_value(ws) AS window_start,
    any_value((epoch_us(we) - epoch_us(ws)) / 60000000.0) AS length_minutes, count(*) AS rows
FROM b
WHERE ws IS NOT NULL AND we IS NOT NULL
  AND (epoch_us(we) - epoch_us(ws) <> 1800000000 OR epoch_us(ws) % 1800000000 <> 0)
GROUP BY 1, 2, 3
