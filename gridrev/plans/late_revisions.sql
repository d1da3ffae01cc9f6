-- Per series, readings a day or more late and the windows they change.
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
v2 AS (SELECT *, fetched_at_ts >= window_end + INTERVAL 24 HOUR AS late FROM valid),
o AS (SELECT *, row_number() OVER (PARTITION BY scope, event_id, late ORDER BY fetched_at_ts DESC, actual_gco2_kwh DESC NULLS LAST, forecast_gco2_kwh DESC NULLS LAST, "index" DESC NULLS LAST, source DESC NULLS LAST, scope DESC NULLS LAST, from_ts DESC NULLS LAST, to_ts DESC NULLS LAST, fetched_at DESC NULLS LAST) AS r FROM v2),
k AS (
    SELECT scope, event_id, count(*) FILTER (WHERE late) AS lr,
        first(actual_gco2_kwh) FILTER (WHERE late AND r = 1) AS lla, bool_or(late) AS has_l,
        first(actual_gco2_kwh) FILTER (WHERE NOT late AND r = 1) AS lta, bool_or(NOT late) AS has_t
    FROM o GROUP BY 1, 2
)
SELECT scope, CAST(sum(lr) AS BIGINT) AS late_readings, count(*) FILTER (WHERE lr > 0) AS late_windows,
    count(*) FILTER (WHERE has_l AND has_t AND lla IS DISTINCT FROM lta) AS changed_windows
FROM k GROUP BY 1
