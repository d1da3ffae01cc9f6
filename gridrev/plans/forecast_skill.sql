-- Mean absolute error of the forecast and of the actual a day earlier, per series.
WITH v AS (
    SELECT scope, event_id, (CASE WHEN regexp_full_match(from_ts, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?(Z|[+-]\d{2}:\d{2})') THEN try_strptime(substr(from_ts, 1, 16) || ':' || coalesce(nullif(regexp_extract(from_ts, '^.{16}:(\d\d)', 1), ''), '00') || '.' || rpad(regexp_extract(from_ts, '^.{19}\.(\d+)', 1), 6, '0') || replace(regexp_extract(from_ts, '(Z|[+-]\d\d:\d\d)$', 1), 'Z', '+00:00'), '%Y-%m-%dT%H:%M:%S.%f%z') AT TIME ZONE 'UTC' END) AS start, CASE WHEN isnan(forecast_gco2_kwh) THEN NULL ELSE forecast_gco2_kwh END AS f, CASE WHEN isnan(actual_gco2_kwh) THEN NULL ELSE actual_gco2_kwh END AS a FROM window_state
), pairs AS (
    SELECT v.*, (SELECT g.a FROM v g WHERE g.scope = v.scope AND g.start = v.start - INTERVAL 24 HOUR AND g.a IS NOT NULL
                 ORDER BY g.event_id DESC LIMIT 1) AS guess FROM v
)
SELECT scope, count(*) AS windows, avg(abs(a - f)) AS forecast_error, avg(abs(a - guess)) AS guess_error,
    1 - avg(abs(a - f)) / nullif(avg(abs(a - guess)), 0) AS skill
FROM pairs WHERE f IS NOT NULL AND a IS NOT NULL AND guess IS NOT NULL GROUP BY scope
