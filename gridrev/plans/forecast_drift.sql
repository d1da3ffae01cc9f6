-- Runs of windows whose forecast errors beyond 10 gather to more than 100, per series and direction.
WITH errors AS (
    SELECT scope, event_id, (CASE WHEN regexp_full_match(from_ts, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?(Z|[+-]\d{2}:\d{2})') THEN try_strptime(substr(from_ts, 1, 16) || ':' || coalesce(nullif(regexp_extract(from_ts, '^.{16}:(\d\d)', 1), ''), '00') || '.' || rpad(regexp_extract(from_ts, '^.{19}\.(\d+)', 1), 6, '0') || replace(regexp_extract(from_ts, '(Z|[+-]\d\d:\d\d)$', 1), 'Z', '+00:00'), '%Y-%m-%dT%H:%M:%S.%f%z') AT TIME ZONE 'UTC' END) AS start, actual_gco2_kwh - forecast_gco2_kwh AS error
    FROM window_state WHERE isfinite(forecast_gco2_kwh) AND isfinite(actual_gco2_kwh)
), steps AS (
    SELECT scope, event_id, start, 'low' AS direction, error - 10 AS step FROM errors
    UNION ALL SELECT scope, event_id, start, 'high', -error - 10 FROM errors
), totals AS (
    SELECT *, sum(step) OVER w AS total, row_number() OVER w AS place, count(*) OVER (PARTITION BY scope, direction) AS places
    FROM steps WINDOW w AS (PARTITION BY scope, direction ORDER BY start, event_id ROWS UNBOUNDED PRECEDING)
), sums AS (
    SELECT *, total - least(0, min(total) OVER w) AS gathered
    FROM totals WINDOW w AS (PARTITION BY scope, direction ORDER BY place ROWS UNBOUNDED PRECEDING)
), runs AS (
    SELECT *, count(*) FILTER (gathered <= 0) OVER (PARTITION BY scope, direction ORDER BY place ROWS UNBOUNDED PRECEDING) AS run FROM sums
)
SELECT scope, direction, arg_min(event_id, place) FILTER (gathered > 100) AS event_id, min(start) AS drift_start,
    min(start) FILTER (gathered > 100) AS alarm_at, CASE WHEN max(place) < max(places) THEN max(start) END AS drift_end, max(gathered) AS peak
FROM runs WHERE gathered > 0 GROUP BY scope, direction, run HAVING max(gathered) > 100
