-- Per start instant, regional actuals around the national actual.
WITH s AS (
    SELECT *,
        (CASE WHEN regexp_full_match(from_ts, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?(Z|[+-]\d{2}:\d{2})') THEN try_strptime(substr(from_ts, 1, 16) || ':' || coalesce(nullif(regexp_extract(from_ts, '^.{16}:(\d\d)', 1), ''), '00') || '.' || rpad(regexp_extract(from_ts, '^.{19}\.(\d+)', 1), 6, '0') || replace(regexp_extract(from_ts, '(Z|[+-]\d\d:\d\d)$', 1), 'Z', '+00:00'), '%Y-%m-%dT%H:%M:%S.%f%z') AT TIME ZONE 'UTC' END) AS window_start,
        (CASE WHEN regexp_full_match(to_ts, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?(Z|[+-]\d{2}:\d{2})') THEN try_strptime(substr(to_ts, 1, 16) || ':' || coalesce(nullif(regexp_extract(to_ts, '^.{16}:(\d\d)', 1), ''), '00') || '.' || rpad(regexp_extract(to_ts, '^.{19}\.(\d+)', 1), 6, '0') || replace(regexp_extract(to_ts, '(Z|[+-]\d\d:\d\d)$', 1), 'Z', '+00:00'), '%Y-%m-%dT%H:%M:%S.%f%z') AT TIME ZONE 'UTC' END) AS window_end,
        CASE WHEN isnan(forecast_gco2_kwh) THEN NULL ELSE forecast_gco2_kwh END AS forecast,
        CASE WHEN isnan(actual_gco2_kwh) THEN NULL ELSE actual_gco2_kwh END AS actual,
        fetched_at_ts AT TIME ZONE 'UTC' AS fetched_utc
    FROM window_state
),
r AS (
    SELECT window_start, count(*) AS regional_windows, min(actual) AS regional_min, max(actual) AS regional_max,
        avg(actual) AS regional_mean
    FROM s WHERE scope <> 'NATIONAL' AND actual IS NOT NULL GROUP BY 1
),
n AS (
    SELECT window_start, actual AS national_actual FROM (
        SELECT window_start, actual, row_number() OVER (PARTITION BY window_start ORDER BY event_id DESC) AS rn
        FROM s WHERE scope = 'NATIONAL'
    ) WHERE rn = 1
)
SELECT r.window_start, regional_windows, regional_min, regional_max, regional_mean, n.national_actual
FROM r LEFT JOIN n USING (window_start)
