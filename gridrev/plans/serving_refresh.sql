-- Every dashboard number of the national series, as one row.
WITH s AS (
    SELECT *,
        (CASE WHEN regexp_full_match(from_ts, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?(Z|[+-]\d{2}:\d{2})') THEN try_strptime(substr(from_ts, 1, 16) || ':' || coalesce(nullif(regexp_extract(from_ts, '^.{16}:(\d\d)', 1), ''), '00') || '.' || rpad(regexp_extract(from_ts, '^.{19}\.(\d+)', 1), 6, '0') || replace(regexp_extract(from_ts, '(Z|[+-]\d\d:\d\d)$', 1), 'Z', '+00:00'), '%Y-%m-%dT%H:%M:%S.%f%z') AT TIME ZONE 'UTC' END) AS window_start,
        (CASE WHEN regexp_full_match(to_ts, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?(Z|[+-]\d{2}:\d{2})') THEN try_strptime(substr(to_ts, 1, 16) || ':' || coalesce(nullif(regexp_extract(to_ts, '^.{16}:(\d\d)', 1), ''), '00') || '.' || rpad(regexp_extract(to_ts, '^.{19}\.(\d+)', 1), 6, '0') || replace(regexp_extract(to_ts, '(Z|[+-]\d\d:\d\d)$', 1), 'Z', '+00:00'), '%Y-%m-%dT%H:%M:%S.%f%z') AT TIME ZONE 'UTC' END) AS window_end,
        CASE WHEN isnan(forecast_gco2_kwh) THEN NULL ELSE forecast_gco2_kwh END AS forecast,
        CASE WHEN isnan(actual_gco2_kwh) THEN NULL ELSE actual_gco2_kwh END AS actual,
        fetched_at_ts AT TIME ZONE 'UTC' AS fetched_utc
    FROM window_state
), a AS (SELECT max(window_end) AS as_of FROM s),
n AS (SELECT * FROM s WHERE scope = 'NATIONAL'),
g AS (
    SELECT count(*) AS window_count, min(window_start) AS coverage_start, max(window_end) AS coverage_end,
    max(fetched_utc) AS latest_fetched_at, count(*) FILTER (WHERE window_start >= a.as_of - INTERVAL 24 HOUR) AS point_count,
        arg_max(source, (window_start, event_id)) AS latest_source,
        arg_max({'f': forecast, 'a': actual, 'i': "index"}, (window_start, event_id)) AS nw
    FROM n, a
)
SELECT window_count, window_count < 10 AS warming_up, point_count, point_count >= 2 AS trend_ready,
    coverage_start, coverage_end, latest_fetched_at, latest_source,
    CAST(trunc(nw.f) AS BIGINT) AS latest_forecast, CAST(trunc(nw.a) AS BIGINT) AS latest_actual,
    nw.a - nw.f AS latest_delta, nw.i AS latest_index
FROM g
