-- Windows whose error is more than five median absolute deviations from the series median.
WITH s AS (
    SELECT *,
        (CASE WHEN regexp_full_match(from_ts, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?(Z|[+-]\d{2}:\d{2})') THEN try_strptime(substr(from_ts, 1, 16) || ':' || coalesce(nullif(regexp_extract(from_ts, '^.{16}:(\d\d)', 1), ''), '00') || '.' || rpad(regexp_extract(from_ts, '^.{19}\.(\d+)', 1), 6, '0') || replace(regexp_extract(from_ts, '(Z|[+-]\d\d:\d\d)$', 1), 'Z', '+00:00'), '%Y-%m-%dT%H:%M:%S.%f%z') AT TIME ZONE 'UTC' END) AS window_start,
        (CASE WHEN regexp_full_match(to_ts, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?(Z|[+-]\d{2}:\d{2})') THEN try_strptime(substr(to_ts, 1, 16) || ':' || coalesce(nullif(regexp_extract(to_ts, '^.{16}:(\d\d)', 1), ''), '00') || '.' || rpad(regexp_extract(to_ts, '^.{19}\.(\d+)', 1), 6, '0') || replace(regexp_extract(to_ts, '(Z|[+-]\d\d:\d\d)$', 1), 'Z', '+00:00'), '%Y-%m-%dT%H:%M:%S.%f%z') AT TIME ZONE 'UTC' END) AS window_end,
        CASE WHEN isnan(forecast_gco2_kwh) THEN NULL ELSE forecast_gco2_kwh END AS forecast,
        CASE WHEN isnan(actual_gco2_kwh) THEN NULL ELSE actual_gco2_kwh END AS actual,
        fetched_at_ts AT TIME ZONE 'UTC' AS fetched_utc
    FROM window_state
),
pe AS (SELECT scope, event_id, window_start, actual - forecast AS error FROM s WHERE forecast IS NOT NULL AND actual IS NOT NULL),
md AS (SELECT scope, median(error) AS median_error FROM pe GROUP BY 1),
dv AS (SELECT pe.*, md.median_error, abs(error - median_error) AS ad FROM pe JOIN md USING (scope)),
ma AS (SELECT scope, median(ad) AS mad FROM dv GROUP BY 1)
SELECT scope, event_id, window_start, error, median_error, mad, (error - median_error) / mad AS score
FROM dv JOIN ma USING (scope) WHERE mad > 0 AND ad > 5 * mad
