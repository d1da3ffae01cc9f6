-- Index moves between consecutive windows 30 minutes apart, per series.
WITH s AS (
    SELECT *,
        (CASE WHEN regexp_full_match(from_ts, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?(Z|[+-]\d{2}:\d{2})') THEN try_strptime(substr(from_ts, 1, 16) || ':' || coalesce(nullif(regexp_extract(from_ts, '^.{16}:(\d\d)', 1), ''), '00') || '.' || rpad(regexp_extract(from_ts, '^.{19}\.(\d+)', 1), 6, '0') || replace(regexp_extract(from_ts, '(Z|[+-]\d\d:\d\d)$', 1), 'Z', '+00:00'), '%Y-%m-%dT%H:%M:%S.%f%z') AT TIME ZONE 'UTC' END) AS window_start,
        (CASE WHEN regexp_full_match(to_ts, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?(Z|[+-]\d{2}:\d{2})') THEN try_strptime(substr(to_ts, 1, 16) || ':' || coalesce(nullif(regexp_extract(to_ts, '^.{16}:(\d\d)', 1), ''), '00') || '.' || rpad(regexp_extract(to_ts, '^.{19}\.(\d+)', 1), 6, '0') || replace(regexp_extract(to_ts, '(Z|[+-]\d\d:\d\d)$', 1), 'Z', '+00:00'), '%Y-%m-%dT%H:%M:%S.%f%z') AT TIME ZONE 'UTC' END) AS window_end,
        CASE WHEN isnan(forecast_gco2_kwh) THEN NULL ELSE forecast_gco2_kwh END AS forecast,
        CASE WHEN isnan(actual_gco2_kwh) THEN NULL ELSE actual_gco2_kwh END AS actual,
        fetched_at_ts AT TIME ZONE 'UTC' AS fetched_utc
    FROM window_state
),
nx AS (
    SELECT scope, "index" AS fi, window_start, lead(window_start) OVER w AS ns, lead("index") OVER w AS ti
    FROM s WHERE scope IS NOT NULL
    WINDOW w AS (PARTITION BY scope ORDER BY window_start, event_id)
)
SELECT scope, fi AS from_index, ti AS to_index, count(*) AS pairs
FROM nx WHERE ns = window_start + INTERVAL 30 MINUTE AND fi IS NOT NULL AND ti IS NOT NULL
GROUP BY 1, 2, 3
