-- Messages, distinct keys and empty values per partition and broker hour.
SELECT topic, "partition", date_trunc('hour', "timestamp" AT TIME ZONE 'UTC') AS hour_start, count(*) AS records,
    count(DISTINCT "key") AS distinct_keys, count(*) FILTER (WHERE "value" IS NULL OR octet_length("value") = 0) AS null_values
FROM topic_messages GROUP BY 1, 2, 3
