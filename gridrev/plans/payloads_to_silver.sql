-- Silver built from poll responses: the latest poll's reading of every window.
WITH p AS (
    SELECT *, CASE WHEN http_status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
                    AND json_type(body, '$.data') = 'ARRAY' THEN json_extract(body, '$.data[*]') END AS elems
    FROM poll_payloads
), pr AS (
    SELECT poll_id, scope, fetched_at, CAST(pos - 1 AS INTEGER) AS element_pos, e
    FROM (SELECT *, unnest(elems) AS e, unnest(generate_series(1, len(elems))) AS pos FROM p WHERE elems IS NOT NULL)
),
rd AS (
    SELECT poll_id, element_pos,
        sha256((CASE WHEN json_type(e, '$.from') = 'VARCHAR' THEN json_extract_string(e, '$.from') END) || '|' || (CASE WHEN json_type(e, '$.to') = 'VARCHAR' THEN json_extract_string(e, '$.to') END) || '|' || scope) AS event_id,
        (CASE WHEN json_type(e, '$.from') = 'VARCHAR' THEN json_extract_string(e, '$.from') END) AS from_ts, (CASE WHEN json_type(e, '$.to') = 'VARCHAR' THEN json_extract_string(e, '$.to') END) AS to_ts,
        (CASE WHEN json_type(e, '$.intensity.forecast') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN CAST(json_extract(e, '$.intensity.forecast') AS DOUBLE) END) AS forecast_gco2_kwh, (CASE WHEN json_type(e, '$.intensity.actual') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN CAST(json_extract(e, '$.intensity.actual') AS DOUBLE) END) AS actual_gco2_kwh,
        (CASE WHEN json_type(e, '$.intensity.index') = 'VARCHAR' THEN json_extract_string(e, '$.intensity.index') END) AS "index",
        strftime(fetched_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%f') || '+00:00' AS fetched_at,
        'gridapi.example/intensity' AS source, scope,
        fetched_at AT TIME ZONE 'UTC' AS polled
    FROM pr
    WHERE (CASE WHEN json_type(e, '$.from') = 'VARCHAR' THEN json_extract_string(e, '$.from') END) IS NOT NULL AND (CASE WHEN json_type(e, '$.to') = 'VARCHAR' THEN json_extract_string(e, '$.to') END) IS NOT NULL
),
v AS (SELECT * FROM rd WHERE (CASE WHEN regexp_full_match(from_ts, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?(Z|[+-]\d{2}:\d{2})') THEN try_strptime(substr(from_ts, 1, 16) || ':' || coalesce(nullif(regexp_extract(from_ts, '^.{16}:(\d\d)', 1), ''), '00') || '.' || rpad(regexp_extract(from_ts, '^.{19}\.(\d+)', 1), 6, '0') || replace(regexp_extract(from_ts, '(Z|[+-]\d\d:\d\d)$', 1), 'Z', '+00:00'), '%Y-%m-%dT%H:%M:%S.%f%z') AT TIME ZONE 'UTC' END) IS NOT NULL AND (CASE WHEN regexp_full_match(to_ts, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?(Z|[+-]\d{2}:\d{2})') THEN try_strptime(substr(to_ts, 1, 16) || ':' || coalesce(nullif(regexp_extract(to_ts, '^.{16}:(\d\d)', 1), ''), '00') || '.' || rpad(regexp_extract(to_ts, '^.{19}\.(\d+)', 1), 6, '0') || replace(regexp_extract(to_ts, '(Z|[+-]\d\d:\d\d)$', 1), 'Z', '+00:00'), '%Y-%m-%dT%H:%M:%S.%f%z') AT TIME ZONE 'UTC' END) IS NOT NULL)
SELECT event_id, from_ts, to_ts, forecast_gco2_kwh, actual_gco2_kwh, "index", fetched_at, source, scope, polled AS fetched_at_ts FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY polled DESC, actual_gco2_kwh DESC NULLS LAST,
        forecast_gco2_kwh DESC NULLS LAST, "index" DESC NULLS LAST, from_ts DESC, to_ts DESC) AS r FROM v
) WHERE r = 1
