-- The forecasts known 12, 6, 3 and 1 hours before each window.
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
), latest AS (
    SELECT * EXCLUDE (rd) FROM (
        SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY fetched_at_ts DESC, actual_gco2_kwh DESC NULLS LAST, forecast_gco2_kwh DESC NULLS LAST, "index" DESC NULLS LAST, source DESC NULLS LAST, scope DESC NULLS LAST, from_ts DESC NULLS LAST, to_ts DESC NULLS LAST, fetched_at DESC NULLS LAST) AS rd FROM valid
    ) WHERE rd = 1
)
SELECT event_id, scope, window_start, CASE WHEN isnan(actual_gco2_kwh) THEN NULL ELSE actual_gco2_kwh END AS actual,
    (SELECT v.forecast_gco2_kwh FROM valid v WHERE v.event_id = l.event_id AND v.forecast_gco2_kwh IS NOT NULL AND NOT isnan(v.forecast_gco2_kwh)
        AND v.fetched_at_ts <= l.window_start - INTERVAL 12 HOUR ORDER BY v.fetched_at_ts DESC, v.actual_gco2_kwh DESC NULLS LAST, v.forecast_gco2_kwh DESC NULLS LAST, v."index" DESC NULLS LAST, v.source DESC NULLS LAST, v.scope DESC NULLS LAST, v.from_ts DESC NULLS LAST, v.to_ts DESC NULLS LAST, v.fetched_at DESC NULLS LAST LIMIT 1) AS forecast_12h,
    (SELECT v.forecast_gco2_kwh FROM valid v WHERE v.event_id = l.event_id AND v.forecast_gco2_kwh IS NOT NULL AND NOT isnan(v.forecast_gco2_kwh)
        AND v.fetched_at_ts <= l.window_start - INTERVAL 6 HOUR ORDER BY v.fetched_at_ts DESC, v.actual_gco2_kwh DESC NULLS LAST, v.forecast_gco2_kwh DESC NULLS LAST, v."index" DESC NULLS LAST, v.source DESC NULLS LAST, v.scope DESC NULLS LAST, v.from_ts DESC NULLS LAST, v.to_ts DESC NULLS LAST, v.fetched_at DESC NULLS LAST LIMIT 1) AS forecast_6h,
    (SELECT v.forecast_gco2_kwh FROM valid v WHERE v.event_id = l.event_id AND v.forecast_gco2_kwh IS NOT NULL AND NOT isnan(v.forecast_gco2_kwh)
        AND v.fetched_at_ts <= l.window_start - INTERVAL 3 HOUR ORDER BY v.fetched_at_ts DESC, v.actual_gco2_kwh DESC NULLS LAST, v.forecast_gco2_kwh DESC NULLS LAST, v."index" DESC NULLS LAST, v.source DESC NULLS LAST, v.scope DESC NULLS LAST, v.from_ts DESC NULLS LAST, v.to_ts DESC NULLS LAST, v.fetched_at DESC NULLS LAST LIMIT 1) AS forecast_3h,
    (SELECT v.forecast_gco2_kwh FROM valid v WHERE v.event_id = l.event_id AND v.forecast_gco2_kwh IS NOT NULL AND NOT isnan(v.forecast_gco2_kwh)
        AND v.fetched_at_ts <= l.window_start - INTERVAL 1 HOUR ORDER BY v.fetched_at_ts DESC, v.actual_gco2_kwh DESC NULLS LAST, v.forecast_gco2_kwh DESC NULLS LAST, v."index" DESC NULLS LAST, v.source DESC NULLS LAST, v.scope DESC NULLS LAST, v.from_ts DESC NULLS LAST, v.to_ts DESC NULLS LAST, v.fetched_at DESC NULLS LAST LIMIT 1) AS forecast_1h
FROM latest l
