-- Coverage, latest fetch and newest window source of the national series, as text.
WITH s AS (
    SELECT *,
        (CASE WHEN regexp_full_match(from_ts, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?(Z|[+-]\d{2}:\d{2})') THEN try_strptime(substr(from_ts, 1, 16) || ':' || coalesce(nullif(regexp_extract(from_ts, '^.{16}:(\d\d)', 1), ''), '00') || '.' || rpad(regexp_extract(from_ts, '^.{19}\.(\d+)', 1), 6, '0') || replace(regexp_extract(from_ts, '(Z|[+-]\d\d:\d\d)$', 1), 'Z', '+00:00'), '%Y-%m-%dT%H:%M:%S.%f%z') AT TIME ZONE 'UTC' END) AS window_start,
        (CASE WHEN regexp_full_match(to_ts, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?(Z|[+-]\d{2}:\d{2})') THEN try_strptime(substr(to_ts, 1, 16) || ':' || coalesce(nullif(regexp_extract(to_ts, '^.{16}:(\d\d)', 1), ''), '00') || '.' || rpad(regexp_extract(to_ts, '^.{19}\.(\d+)', 1), 6, '0') || replace(regexp_extract(to_ts, '(Z|[+-]\d\d:\d\d)$', 1), 'Z', '+00:00'), '%Y-%m-%dT%H:%M:%S.%f%z') AT TIME ZONE 'UTC' END) AS window_end,
        CASE WHEN isnan(forecast_gco2_kwh) THEN NULL ELSE forecast_gco2_kwh END AS forecast,
        CASE WHEN isnan(actual_gco2_kwh) THEN NULL ELSE actual_gco2_kwh END AS actual,
        fetched_at_ts AT TIME ZONE 'UTC' AS fetched_utc
    FROM window_state
),
n AS (SELECT * FROM s WHERE scope = 'NATIONAL'),
g AS (
    SELECT count(*) AS c, min(window_start) AS st, max(window_end) AS en, max(fetched_utc) AS fe,
        arg_max(source, (window_start, event_id)) AS src
    FROM n
)
SELECT CASE WHEN c > 0 THEN strftime(st, '%Y-%m-%d %H:%M:%S') || '+00:00 → ' || strftime(en, '%Y-%m-%d %H:%M:%S') || '+00:00'
        ELSE 'No data yet.' END AS coverage_text,
    coalesce(strftime(fe, '%Y-%m-%d %H:%M:%S.%f') || '+00:00', 'N/A') AS latest_fetch_text,
    coalesce(src, 'N/A') AS source_text
FROM g
