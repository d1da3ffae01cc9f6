-- Per window, runs of unchanged forecast, actual and index with validity intervals.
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
l AS (
    SELECT *, lag(forecast_gco2_kwh) OVER w AS pf, lag(actual_gco2_kwh) OVER w AS pa, lag("index") OVER w AS pi,
        row_number() OVER w AS rn
    FROM valid WINDOW w AS (PARTITION BY event_id ORDER BY fetched_at_ts, actual_gco2_kwh NULLS FIRST, forecast_gco2_kwh NULLS FIRST, "index" NULLS FIRST, source NULLS FIRST, scope NULLS FIRST, from_ts NULLS FIRST, to_ts NULLS FIRST, fetched_at NULLS FIRST)
),
c AS (
    SELECT *, CASE WHEN rn = 1 OR forecast_gco2_kwh IS DISTINCT FROM pf OR actual_gco2_kwh IS DISTINCT FROM pa
        OR "index" IS DISTINCT FROM pi THEN 1 ELSE 0 END AS chg FROM l
),
v AS (SELECT *, sum(chg) OVER (PARTITION BY event_id ORDER BY fetched_at_ts, actual_gco2_kwh NULLS FIRST, forecast_gco2_kwh NULLS FIRST, "index" NULLS FIRST, source NULLS FIRST, scope NULLS FIRST, from_ts NULLS FIRST, to_ts NULLS FIRST, fetched_at NULLS FIRST ROWS UNBOUNDED PRECEDING) AS version FROM c),
g AS (
    SELECT event_id, CAST(version AS INTEGER) AS version, min(fetched_at_ts) AS valid_from, count(*) AS readings,
        first(forecast_gco2_kwh) AS forecast, first(actual_gco2_kwh) AS actual, first("index") AS "index"
    FROM v GROUP BY 1, 2
)
SELECT event_id, version, valid_from, lead(valid_from) OVER w AS valid_to, lead(version) OVER w IS NULL AS is_current,
    forecast, actual, "index", readings
FROM g WINDOW w AS (PARTITION BY event_id ORDER BY version)
