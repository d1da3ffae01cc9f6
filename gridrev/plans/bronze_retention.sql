-- Readings fetched after the middle of the history, and older ones that are their key's latest.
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
), k AS (
    SELECT make_timestamp((min(epoch_us(fetched_at_ts)) + max(epoch_us(fetched_at_ts))) // 2) AS keep_from FROM parsed
)
SELECT event_id, from_ts, to_ts, forecast_gco2_kwh, actual_gco2_kwh, "index", fetched_at, source, scope FROM parsed p, k
WHERE p.fetched_at_ts IS NULL OR p.fetched_at_ts >= k.keep_from
   OR EXISTS (SELECT 1 FROM latest l WHERE l.event_id IS NOT DISTINCT FROM p.event_id AND l.from_ts IS NOT DISTINCT FROM p.from_ts AND l.to_ts IS NOT DISTINCT FROM p.to_ts AND l.forecast_gco2_kwh IS NOT DISTINCT FROM p.forecast_gco2_kwh AND l.actual_gco2_kwh IS NOT DISTINCT FROM p.actual_gco2_kwh AND l."index" IS NOT DISTINCT FROM p."index" AND l.fetched_at IS NOT DISTINCT FROM p.fetched_at AND l.source IS NOT DISTINCT FROM p.source AND l.scope IS NOT DISTINCT FROM p.scope)
