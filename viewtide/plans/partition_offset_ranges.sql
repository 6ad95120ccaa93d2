-- Offset range, distinct records, gaps, copies and time range per topic partition.
SELECT topic, "partition", min("offset") AS min_offset, max("offset") AS max_offset,
       count(DISTINCT "offset") AS records,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing,
       count(*) - count(DISTINCT "offset") AS copies,
       min("timestamp") AS min_ts, max("timestamp") AS max_ts
FROM tracking_records
GROUP BY topic, "partition"
