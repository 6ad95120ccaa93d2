-- Daily product views and distinct visitors over the distinct replay envelopes.
WITH d AS (SELECT DISTINCT * FROM tracking_envelopes),
e AS (SELECT d.*, unnest(range(len(events))) AS i FROM d),
v AS (
  SELECT CAST(timezone('UTC', arrival_ts) AS DATE) AS day, events[i + 1].properties['products'] AS products,
         context['visitorId'] AS visitorId
  FROM e
  WHERE events[i + 1].properties['core:productView'] = '1'
)
SELECT day, products, count(*) AS views, count(DISTINCT visitorId) AS visitors
FROM v
GROUP BY day, products
