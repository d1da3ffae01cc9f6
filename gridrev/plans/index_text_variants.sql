-- Index texts other than the five canonical ones.
SELECT "index", count(*) AS rows,
    CASE WHEN lower(trim(any_value("index"))) IN ('very low', 'low', 'moderate', 'high', 'very high')
        THEN lower(trim(any_value("index"))) END AS canonical
FROM bronze_readings
WHERE "index" IS NOT NULL AND "index" NOT IN ('very low', 'low', 'moderate', 'high', 'very high')
GROUP BY 1
