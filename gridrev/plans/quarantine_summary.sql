-- Rejected Bronze readings per UTC fetch day and reason.
WITH parsed AS (
    SELECT *,
        (CASE WHEN regexp_full_match(from_ts, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?(Z|[+-]\d{2}:\d{2})') THEN try_strptime(substr(from_ts, 1, 16) || ':' || coalesce(nullif(regexp_extract(from_ts, '^.{16}:(\d\d)', 1), ''), '00') || '.' || rpad(regexp_extract(from_ts, '^.{19}\.(\d+)', 1), 6, '0') || replace(regexp_extract(from_ts, '(Z|[+-]\d\d:\d\d)$', 1), 'Z', '+00:00'), '%Y-%m-%dT%H:%M:%S.%f%z') AT TIME ZONE 'UTC' END) AS window_start,
        (CASE WHEN regexp_full_match(to_ts, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?(Z|[+-]\d{2}:\d{2})') THEN try_strptime(substr(to_ts, 1, 16) || ':' || coalesce(nullif(regexp_extract(to_ts, '^.{16}:(\d\d)', 1), ''), '00') || '.' || rpad(regexp_extract(to_ts, '^.{19}\.(\d+)', 1), 6, '0') || replace(regexp_extract(to_ts, '(Z|[+-]\d\d:\d\d)$', 1), 'Z', '+00:00'), '%Y-%m-%dT%H:%M:%S.%f%z') AT TIME ZONE 'UTC' END) AS window_end,
        (CASE WHEN regexp_full_match(fetched_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?(Z|[+-]\d{2}:\d{2})') THEN try_strptime(substr(fetched_at, 1, 16) || ':' || coalesce(nullif(regexp_extract(fetched_at, '^.{16}:(\d\d)', 1), ''), '00') || '.' || rpad(regexp_extract(fetched_at, '^.{19}\.(\d+)', 1), 6, '0') || replace(regexp_extract(fetched_at, '(Z|[+-]\d\d:\d\d)$', 1), 'Z', '+00:00'), '%Y-%m-%dT%H:%M:%S.%f%z') AT TIME ZONE 'UTC' END) AS fetched_at_ts
    FROM bronze_readings
),
r AS (
    SELECT CAST(fetched_at_ts AS DATE) AS fetch_date,
        CASE
            WHEN event_id IS NULL AND from_ts IS NULL AND to_ts IS NULL AND forecast_gco2_kwh IS NULL
                AND actual_gco2_kwh IS NULL AND "index" IS NULL AND fetched_at IS NULL AND source IS NULL
                AND scope IS NULL THEN 'all_null'
            WHEN event_id IS NULL THEN 'missing_key'
            WHEN from_ts IS NULL OR to_ts IS NULL THEN 'missing_bounds'
            WHEN fetched_at IS NULL THEN 'missing_fetch'
            WHEN window_start IS NULL OR window_end IS NULL THEN 'bad_bounds'
            WHEN fetched_at_ts IS NULL THEN 'bad_fetch'
        END AS reason
    FROM parsed
)
SELECT fetch_date, reason, count(*) AS rows FROM r WHERE reason IS NOT NULL GROUP BY 1, 2
