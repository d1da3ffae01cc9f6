-- Broker records repeated with byte-equal key and value within a topic.
SELECT topic, "key", "value", copies, fp.p AS first_partition, fp.o AS first_offset, last_timestamp FROM (
    SELECT topic, "key", "value", count(*) AS copies,
        min({'p': "partition", 'o': "offset"}) AS fp, max("timestamp") AT TIME ZONE 'UTC' AS last_timestamp
    FROM topic_messages GROUP BY 1, 2, 3 HAVING count(*) > 1
)
