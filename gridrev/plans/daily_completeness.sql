-- Per series and day, half-hour slots present and with an actual.
WITH parsed AS (
    SELECT *,
        (CASE WHEN regexp_full_match(from_ts, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?(Z|[+-]\d{2}:\d{2})') THEN try_strptime(substr(from_ts, 1, 16) || ':' || coalesce(nullif(regexp_extract(from_ts, '^.{16}:(\d\d)', 1), ''), '00') || '.' || rpad(regexp_extract(from_ts, '^.{19}\.(\d+)', 1), 6, '0') || replace(regexp_extract(from_ts, '(Z|[+-]\d\d:\d\d)$', 1), 'Z', '+00:00'), '%Y-%m-%dT%H:%M:%S.%f%z') AT TIME ZONE 'UTC' END) AS window_start,
        (CASE WHEN regexp_full_match(to_ts, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?(Z|[+-]\d{2}:\d{2})') THEN try_strptime(substr(to_ts, 1, 16) || ':' || coalesce(nullif(regexp_extract(to_ts, '^.{16}:(\d\d)', 1), ''), '00') || '.' || rpad(regexp_extract(to_ts, '^.{19}\.(\d+)', 1), 6, '0') || replace(regexp_extract(to_ts, '(Z|[+-]\d\d:\d\d)$', 1), 'Z', '+00:00'), '%Y-%m-%dT%H:%M:%S.%f%z') AT TIME ZONE 'UTC' END) AS window_end,
        (CASE WHEN regexp_full_match(fetched_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?(Z|[+-]\d{2}:\d{2})') THEN try_strptime(substr(fetched_at, 1, 16) || ':' || coalesce(nullif(regexp_extract(fetched_at, '^.{16}:(\d\d)', 1), ''), '00') || '.' || rpad(regexp_extract(fetched_at, '^.{19}\.(\d+)', 1), 6, '0') || replace(regexp_extract(fetched_at, '(Z|[+-]\d\d:\d\d)$', 1), 'Z', '+00:00'), '%Y-%m-%dT%H:%M:%S.%f%z') AT TIME ZONE 'UTC' END) AS fetched_at_ts
    FROM bronze_readings
), valid AS (
    SELECT * FROM parsed
    WHERE event_id IS NOT NULL AND from_ts IS NOT NULL AND to_ts IS NOT NULL AND fetched_at IS NOT NULL
      AND window_start IS NOT NULL AND window_end IS NOT NULL AND fetched_at_ts IS NOT NULL
),
sl AS (
    SELECT scope, window_start, bool_or((actual_gco2_kwh IS NOT NULL AND NOT isnan(actual_gco2_kwh))) AS has_actual FROM valid
    WHERE scope IS NOT NULL AND epoch_us(window_start) % 1800000000 = 0 GROUP BY 1, 2
)
SELECT scope, CAST(window_start AS DATE) AS window_date, count(*) AS slots_present,
    count(*) FILTER (WHERE has_actual) AS slots_with_actual, count(*) / 48.0 AS completeness
FROM sl GROUP BY 1, 2
