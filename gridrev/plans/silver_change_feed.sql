-- Each day's latest reading of a key that is later than all before it, with the row it replaced.
WITH parsed AS (
    SELECT *,
        (CASE WHEN regexp_full_match(from_ts, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?(Z|[+-]\d{2}:\d{2})') THEN try_strptime(substr(from_ts, 1, 16) || ':' || coalesce(nullif(regexp_extract(from_ts, '^.{16}:(\d\d)', 1), ''), '00') || '.' || rpad(regexp_extract(from_ts, '^.{19}\.(\d+)', 1), 6, '0') || replace(regexp_extract(from_ts, '(Z|[+-]\d\d:\d\d)$', 1), 'Z', '+00:00'), '%Y-%m-%dT%H:%M:%S.%f%z') AT TIME ZONE 'UTC' END) AS window_start,
        (CASE WHEN regexp_full_match(to_ts, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?(Z|[+-]\d{2}:\d{2})') THEN try_strptime(substr(to_ts, 1, 16) || ':' || coalesce(nullif(regexp_extract(to_ts, '^.{16}:(\d\d)', 1), ''), '00') || '.' || rpad(regexp_extract(to_ts, '^.{19}\.(\d+)', 1), 6, '0') || replace(regexp_extract(to_ts, '(Z|[+-]\d\d:\d\d)$', 1), 'Z', '+00:00'), '%Y-%m-%dT%H:%M:%S.%f%z') AT TIME ZONE 'UTC' END) AS window_end,
        (CASE WHEN regexp_full_match(fetched_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?(Z|[+-]\d{2}:\d{2})') THEN try_strptime(substr(fetched_at, 1, 16) || ':' || coalesce(nullif(regexp_extract(fetched_at, '^.{16}:(\d\d)', 1), ''), '00') || '.' || rpad(regexp_extract(fetched_at, '^.{19}\.(\d+)', 1), 6, '0') || replace(regexp_extract(fetched_at, '(Z|[+-]\d\d:\d\d)$', 1), 'Z', '+00:00'), '%Y-%m-%dT%H:%M:%S.%f%z') AT TIME ZONE 'UTC' END) AS fetched_at_ts
    FROM bronze_readings
), valid AS (
    SELECT * FROM parsed
    WHERE event_id IS NOT NULL AND from_ts IS NOT NULL AND to_ts IS NOT NULL AND fetched_at IS NOT NULL
      AND window_start IS NOT NULL AND window_end IS NOT NULL AND fetched_at_ts IS NOT NULL
), latest AS (
    SELECT * EXCLUDE (rd) FROM (
        SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY fetched_at_ts DESC, actual_gco2_kwh DESC NULLS LAST, forecast_gco2_kwh DESC NULLS LAST, "index" DESC NULLS LAST, source DESC NULLS LAST, scope DESC NULLS LAST, from_ts DESC NULLS LAST, to_ts DESC NULLS LAST, fetched_at DESC NULLS LAST) AS rd FROM valid
    ) WHERE rd = 1
), daily AS (
    SELECT CAST(fetched_at_ts AS DATE) AS batch_date, event_id, from_ts, to_ts, forecast_gco2_kwh, actual_gco2_kwh, "index", fetched_at, source, scope, fetched_at_ts FROM (
        SELECT *, row_number() OVER (PARTITION BY event_id, CAST(fetched_at_ts AS DATE) ORDER BY fetched_at_ts DESC, actual_gco2_kwh DESC NULLS LAST, forecast_gco2_kwh DESC NULLS LAST, "index" DESC NULLS LAST, source DESC NULLS LAST, scope DESC NULLS LAST, from_ts DESC NULLS LAST, to_ts DESC NULLS LAST, fetched_at DESC NULLS LAST) AS rd FROM valid
    ) WHERE rd = 1
    UNION ALL
    SELECT NULL, event_id, from_ts, to_ts, forecast_gco2_kwh, actual_gco2_kwh, "index", fetched_at, source, scope, fetched_at_ts FROM window_state
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY fetched_at_ts ASC, actual_gco2_kwh ASC NULLS FIRST, forecast_gco2_kwh ASC NULLS FIRST, "index" ASC NULLS FIRST, source ASC NULLS FIRST, scope ASC NULLS FIRST, from_ts ASC NULLS FIRST, to_ts ASC NULLS FIRST, fetched_at ASC NULLS FIRST, batch_date NULLS FIRST) AS place FROM daily
), held AS (  -- a daily row enters if it is later than the state's row; days themselves rise in fetch time
    SELECT r.*, s.place AS state_place FROM ranked r
    LEFT JOIN (SELECT event_id, place FROM ranked WHERE batch_date IS NULL) s USING (event_id)
), entered AS (
    SELECT *, lag(from_ts) OVER w AS old_from_ts, lag(to_ts) OVER w AS old_to_ts, lag(forecast_gco2_kwh) OVER w AS old_forecast_gco2_kwh, lag(actual_gco2_kwh) OVER w AS old_actual_gco2_kwh, lag("index") OVER w AS old_index, lag(fetched_at) OVER w AS old_fetched_at, lag(source) OVER w AS old_source, lag(scope) OVER w AS old_scope, lag(event_id) OVER w AS old_key FROM held
    WHERE state_place IS NULL OR place >= state_place
    WINDOW w AS (PARTITION BY event_id ORDER BY place)
)
SELECT batch_date, event_id, CASE WHEN old_key IS NULL THEN 'insert' ELSE 'update' END AS change,
    from_ts, to_ts, forecast_gco2_kwh, actual_gco2_kwh, "index", fetched_at, source, scope, old_from_ts, old_to_ts, old_forecast_gco2_kwh, old_actual_gco2_kwh, old_index, old_fetched_at, old_source, old_scope
FROM entered e WHERE batch_date IS NOT NULL AND NOT (old_key IS NOT NULL AND from_ts IS NOT DISTINCT FROM old_from_ts AND old_key IS NOT NULL AND to_ts IS NOT DISTINCT FROM old_to_ts AND old_key IS NOT NULL AND forecast_gco2_kwh IS NOT DISTINCT FROM old_forecast_gco2_kwh AND old_key IS NOT NULL AND actual_gco2_kwh IS NOT DISTINCT FROM old_actual_gco2_kwh AND old_key IS NOT NULL AND "index" IS NOT DISTINCT FROM old_index AND old_key IS NOT NULL AND fetched_at IS NOT DISTINCT FROM old_fetched_at AND old_key IS NOT NULL AND source IS NOT DISTINCT FROM old_source AND old_key IS NOT NULL AND scope IS NOT DISTINCT FROM old_scope)
