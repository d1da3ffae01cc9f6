-- Every broker record parsed into reading columns.
WITH m AS (
    SELECT *, CASE WHEN json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt END AS j
    FROM (SELECT *, try(decode("value")) AS txt FROM topic_messages)
)
SELECT topic, "partition", "offset", (CASE WHEN json_type(j, '$.event_id') = 'VARCHAR' THEN json_extract_string(j, '$.event_id') END) AS event_id, (CASE WHEN json_type(j, '$.from_ts') = 'VARCHAR' THEN json_extract_string(j, '$.from_ts') END) AS from_ts, (CASE WHEN json_type(j, '$.to_ts') = 'VARCHAR' THEN json_extract_string(j, '$.to_ts') END) AS to_ts,
    (CASE WHEN json_type(j, '$.forecast_gco2_kwh') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN CAST(json_extract(j, '$.forecast_gco2_kwh') AS DOUBLE) WHEN json_type(j, '$.forecast_gco2_kwh') = 'VARCHAR' AND json_extract_string(j, '$.forecast_gco2_kwh') = 'NaN' THEN CAST('NaN' AS DOUBLE) END) AS forecast_gco2_kwh, (CASE WHEN json_type(j, '$.actual_gco2_kwh') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN CAST(json_extract(j, '$.actual_gco2_kwh') AS DOUBLE) WHEN json_type(j, '$.actual_gco2_kwh') = 'VARCHAR' AND json_extract_string(j, '$.actual_gco2_kwh') = 'NaN' THEN CAST('NaN' AS DOUBLE) END) AS actual_gco2_kwh,
    (CASE WHEN json_type(j, '$.index') = 'VARCHAR' THEN json_extract_string(j, '$.index') END) AS "index", (CASE WHEN json_type(j, '$.fetched_at') = 'VARCHAR' THEN json_extract_string(j, '$.fetched_at') END) AS fetched_at, (CASE WHEN json_type(j, '$.source') = 'VARCHAR' THEN json_extract_string(j, '$.source') END) AS source, (CASE WHEN json_type(j, '$.scope') = 'VARCHAR' THEN json_extract_string(j, '$.scope') END) AS scope
FROM m
