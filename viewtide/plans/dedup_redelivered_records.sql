-- One row per record coordinate triple with the number of delivered copies.
SELECT topic, "partition", "offset", any_value(key) AS key, any_value(value) AS value,
       any_value("timestamp") AS "timestamp", count(*) AS copies
FROM tracking_records
GROUP BY topic, "partition", "offset"
