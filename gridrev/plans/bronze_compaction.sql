-- Distinct Bronze rows with their UTC fetch date.
SELECT DISTINCT event_id, from_ts, to_ts, forecast_gco2_kwh, actual_gco2_kwh, "index", fetched_at, source, scope, CAST((CASE WHEN regexp_full_match(fetched_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?(Z|[+-]\d{2}:\d{2})') THEN try_strptime(substr(fetched_at, 1, 16) || ':' || coalesce(nullif(regexp_extract(fetched_at, '^.{16}:(\d\d)', 1), ''), '00') || '.' || rpad(regexp_extract(fetched_at, '^.{19}\.(\d+)', 1), 6, '0') || replace(regexp_extract(fetched_at, '(Z|[+-]\d\d:\d\d)$', 1), 'Z', '+00:00'), '%Y-%m-%dT%H:%M:%S.%f%z') AT TIME ZONE 'UTC' END) AS DATE) AS fetch_date FROM bronze_readings
