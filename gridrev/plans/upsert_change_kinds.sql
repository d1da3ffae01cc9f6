-- Keys per outcome of a newer-wins upsert of Bronze into Silver.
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
),
c AS (
    SELECT event_id, from_ts, to_ts, forecast_gco2_kwh, actual_gco2_kwh, "index", fetched_at, source, scope, fetched_at_ts AT TIME ZONE 'UTC' AS fetched_at_ts, 0 AS tag FROM window_state
    UNION ALL
    SELECT event_id, from_ts, to_ts, forecast_gco2_kwh, actual_gco2_kwh, "index", fetched_at, source, scope, fetched_at_ts, 1 AS tag FROM latest
),
w AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY fetched_at_ts DESC, actual_gco2_kwh DESC NULLS LAST, forecast_gco2_kwh DESC NULLS LAST, "index" DESC NULLS LAST, source DESC NULLS LAST, scope DESC NULLS LAST, from_ts DESC NULLS LAST, to_ts DESC NULLS LAST, fetched_at DESC NULLS LAST, tag) AS rk FROM c) WHERE rk = 1
),
k AS (
    SELECT c.event_id, bool_or(tag = 0) AS in_s, bool_or(tag = 1) AS in_b FROM c GROUP BY 1
),
s0 AS (SELECT * FROM c WHERE tag = 0),
kinds AS (
    SELECT CASE
        WHEN NOT k.in_s THEN 'insert'
        WHEN NOT k.in_b THEN 'untouched'
        WHEN w.tag = 0 THEN 'target_kept'
        WHEN w.from_ts IS NOT DISTINCT FROM s0.from_ts AND w.to_ts IS NOT DISTINCT FROM s0.to_ts
            AND w.forecast_gco2_kwh IS NOT DISTINCT FROM s0.forecast_gco2_kwh
            AND w.actual_gco2_kwh IS NOT DISTINCT FROM s0.actual_gco2_kwh AND w."index" IS NOT DISTINCT FROM s0."index"
            AND w.source IS NOT DISTINCT FROM s0.source AND w.scope IS NOT DISTINCT FROM s0.scope THEN 'update_fetch_only'
        ELSE 'update_values' END AS kind
    FROM k JOIN w USING (event_id) LEFT JOIN s0 USING (event_id)
)
SELECT kind, count(*) AS key_count FROM kinds GROUP BY 1
