-- Per series, windows whose first reading differs from the latest.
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
o AS (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY fetched_at_ts, actual_gco2_kwh NULLS FIRST, forecast_gco2_kwh NULLS FIRST, "index" NULLS FIRST, source NULLS FIRST, scope NULLS FIRST, from_ts NULLS FIRST, to_ts NULLS FIRST, fetched_at NULLS FIRST) AS ra,
        row_number() OVER (PARTITION BY event_id ORDER BY fetched_at_ts DESC, actual_gco2_kwh DESC NULLS LAST, forecast_gco2_kwh DESC NULLS LAST, "index" DESC NULLS LAST, source DESC NULLS LAST, scope DESC NULLS LAST, from_ts DESC NULLS LAST, to_ts DESC NULLS LAST, fetched_at DESC NULLS LAST) AS rd
    FROM valid
),
f AS (SELECT * FROM o WHERE ra = 1),
l AS (SELECT * FROM o WHERE rd = 1)
SELECT l.scope, count(*) AS windows,
    count(*) FILTER (WHERE f.actual_gco2_kwh IS DISTINCT FROM l.actual_gco2_kwh) AS differ_actual,
    count(*) FILTER (WHERE f.actual_gco2_kwh IS DISTINCT FROM l.actual_gco2_kwh
        OR f.forecast_gco2_kwh IS DISTINCT FROM l.forecast_gco2_kwh OR f."index" IS DISTINCT FROM l."index") AS differ_any
FROM f JOIN l USING (event_id) GROUP BY 1
