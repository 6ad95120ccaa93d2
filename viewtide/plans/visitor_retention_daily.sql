-- Visitor cohorts by first active UTC day, and how many are active on each later day.
WITH d AS (SELECT DISTINCT * FROM tracking_envelopes),
a AS (
  SELECT DISTINCT context['visitorId'] AS visitorId, CAST(timezone('UTC', arrival_ts) AS DATE) AS day
  FROM d WHERE context['visitorId'] IS NOT NULL
),
c AS (SELECT visitorId, min(day) AS cohort_date FROM a GROUP BY visitorId),
s AS (SELECT cohort_date, count(*) AS cohort_size FROM c GROUP BY cohort_date)
SELECT c.cohort_date, CAST(a.day - c.cohort_date AS INTEGER) AS day_offset, count(*) AS visitors, s.cohort_size
FROM a JOIN c USING (visitorId) JOIN s USING (cohort_date)
GROUP BY c.cohort_date, a.day - c.cohort_date, s.cohort_size
