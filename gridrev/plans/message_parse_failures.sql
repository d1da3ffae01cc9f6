-- Per partition, records by the first cause that stops them being read.
WITH t0 AS (SELECT *, try(decode("value")) AS txt FROM topic_messages),
t AS (SELECT *, CASE WHEN json_valid(txt) THEN txt END AS j FROM t0),
c AS (
    SELECT "partition",
        CASE
            WHEN "value" IS NULL THEN 'null_value'
            WHEN octet_length("value") = 0 THEN 'empty'
            WHEN j IS NULL THEN 'not_json'
            WHEN json_type(j) <> 'OBJECT' THEN 'not_object'
            WHEN coalesce(json_type(j, '$.event_id'), 'NULL') <> 'VARCHAR' THEN 'no_key_field'
            WHEN coalesce(json_type(j, '$.forecast_gco2_kwh'), 'NULL') NOT IN ('NULL', 'DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')
              OR coalesce(json_type(j, '$.actual_gco2_kwh'), 'NULL') NOT IN ('NULL', 'DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')
                THEN 'bad_measure'
            ELSE 'ok'
        END AS cause
    FROM t
)
SELECT "partition", cause, count(*) AS records FROM c GROUP BY 1, 2
