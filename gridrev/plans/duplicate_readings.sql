-- Exactly repeated Bronze rows with their number of copies.
SELECT event_id, from_ts, to_ts, forecast_gco2_kwh, actual_gco2_kwh, "index", fetched_at, source, scope, count(*) AS copies FROM bronze_readings
GROUP BY ALL HAVING count(*) > 1
