-- Payloads sent two or more times under different offsets of one partition.
WITH r AS (SELECT DISTINCT topic, "partition", "offset", key, value, "timestamp" FROM tracking_records)
SELECT topic, "partition", key, count(*) AS records, min("offset") AS first_offset,
       max("offset") AS last_offset, min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM r
WHERE value IS NOT NULL AND octet_length(value) > 0
GROUP BY topic, "partition", key, value
HAVING count(*) >= 2
