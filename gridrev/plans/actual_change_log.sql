-- Per window, the first reading and each reading that changed the actual.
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
d AS (SELECT DISTINCT event_id, from_ts, to_ts, forecast_gco2_kwh, actual_gco2_kwh, "index", fetched_at, source, scope, fetched_at_ts FROM valid),
l AS (
    SELECT *, lag(actual_gco2_kwh) OVER w AS prev_a, row_number() OVER w AS rn FROM d
    WINDOW w AS (PARTITION BY event_id ORDER BY fetched_at_ts, actual_gco2_kwh NULLS FIRST, forecast_gco2_kwh NULLS FIRST, "index" NULLS FIRST, source NULLS FIRST, scope NULLS FIRST, from_ts NULLS FIRST, to_ts NULLS FIRST, fetched_at NULLS FIRST)
),
e AS (SELECT * FROM l WHERE rn = 1 OR actual_gco2_kwh IS DISTINCT FROM prev_a)
SELECT event_id, CAST(row_number() OVER (PARTITION BY event_id ORDER BY fetched_at_ts, actual_gco2_kwh NULLS FIRST, forecast_gco2_kwh NULLS FIRST, "index" NULLS FIRST, source NULLS FIRST, scope NULLS FIRST, from_ts NULLS FIRST, to_ts NULLS FIRST, fetched_at NULLS FIRST) AS INTEGER) AS seq,
    fetched_at_ts, actual_gco2_kwh AS actual, CASE WHEN rn = 1 THEN NULL ELSE prev_a END AS previous_actual
FROM e
