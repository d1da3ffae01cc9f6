-- Every half hour of each series: measured, else forecast, else on the line between its neighbours.
WITH parsed AS (
    SELECT scope, event_id, fetched_at_ts, (CASE WHEN regexp_full_match(from_ts, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?(Z|[+-]\d{2}:\d{2})') THEN try_strptime(substr(from_ts, 1, 16) || ':' || coalesce(nullif(regexp_extract(from_ts, '^.{16}:(\d\d)', 1), ''), '00') || '.' || rpad(regexp_extract(from_ts, '^.{19}\.(\d+)', 1), 6, '0') || replace(regexp_extract(from_ts, '(Z|[+-]\d\d:\d\d)$', 1), 'Z', '+00:00'), '%Y-%m-%dT%H:%M:%S.%f%z') AT TIME ZONE 'UTC' END) AS window_start,
        CASE WHEN isfinite(actual_gco2_kwh) THEN actual_gco2_kwh END AS actual, CASE WHEN isfinite(forecast_gco2_kwh) THEN forecast_gco2_kwh END AS forecast
    FROM window_state
), half_hours AS (
    SELECT scope, window_start, coalesce(actual, forecast) AS intensity, CASE WHEN actual IS NULL THEN 'forecast' ELSE 'measured' END AS origin
    FROM parsed WHERE coalesce(actual, forecast) IS NOT NULL AND epoch_us(window_start) % 1800000000 = 0
    QUALIFY row_number() OVER (PARTITION BY scope, window_start ORDER BY actual IS NULL, fetched_at_ts DESC, event_id DESC) = 1
), grid AS (
    SELECT scope, unnest(generate_series(min(window_start), max(window_start), INTERVAL 30 MINUTE)) AS window_start FROM half_hours GROUP BY scope
)
SELECT g.scope, g.window_start,
    CASE WHEN b.window_start = g.window_start THEN b.intensity
         ELSE b.intensity + (a.intensity - b.intensity) * (epoch(g.window_start) - epoch(b.window_start)) / (epoch(a.window_start) - epoch(b.window_start)) END AS intensity,
    CASE WHEN b.window_start = g.window_start THEN b.origin ELSE 'interpolated' END AS origin
FROM grid g
ASOF JOIN half_hours b ON b.scope = g.scope AND b.window_start <= g.window_start
ASOF JOIN half_hours a ON a.scope = g.scope AND a.window_start >= g.window_start
