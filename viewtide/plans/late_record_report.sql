-- Records created at least a minute before the latest record appended ahead of them.
WITH r AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM tracking_records),
a AS (
  SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS ahead_ts
  FROM r
)
SELECT topic, "partition", "offset", "timestamp", ahead_ts,
       epoch_ms(ahead_ts) - epoch_ms("timestamp") AS lateness_ms
FROM a
WHERE epoch_ms(ahead_ts) - epoch_ms("timestamp") >= 60000
