-- Bronze keys that are not the hash of their own bound texts and scope.
SELECT event_id, from_ts, to_ts, scope, sha256(from_ts || '|' || to_ts || '|' || scope) AS expected_id, count(*) AS rows
FROM bronze_readings
WHERE event_id IS NOT NULL AND from_ts IS NOT NULL AND to_ts IS NOT NULL AND scope IS NOT NULL
  AND event_id <> sha256(from_ts || '|' || to_ts || '|' || scope)
GROUP BY 1, 2, 3, 4, 5
