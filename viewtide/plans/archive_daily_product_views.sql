-- Archived views per first folder and product, with distinct visitors.
WITH lines AS (
  SELECT dt,
         line->>'$.category' AS category,
         line->>'$.coreProductView' AS coreProductView,
         line->>'$.genre' AS genre,
         line->>'$.genreId' AS genreId,
         line->>'$.genreIdDetail' AS genreIdDetail,
         line->>'$.host' AS host,
         line->>'$.ipaddress' AS ipaddress,
         line->>'$.pageName' AS pageName,
         line->>'$.products' AS products,
         line->>'$.referer' AS referer,
         line->>'$.siteSections' AS siteSections,
         line->>'$.subCategory' AS subCategory,
         line->>'$.userAgent' AS userAgent,
         line->>'$.userId' AS userId,
         line->>'$.visitorId' AS visitorId,
         CAST(line->>'$.serverTimestamp' AS BIGINT) AS ts
  FROM event_archive
  WHERE json_valid(line) AND json_type(line) = 'OBJECT'
), ranked AS (
  SELECT *, min(ts) OVER (PARTITION BY category, coreProductView, genre, genreId, genreIdDetail, host, ipaddress, pageName, products, referer, siteSections, subCategory, userAgent, userId, visitorId) AS min_ts FROM lines
), views AS (
  SELECT products, visitorId, min(dt) FILTER (WHERE ts = min_ts) AS first_dt
  FROM ranked
  GROUP BY category, coreProductView, genre, genreId, genreIdDetail, host, ipaddress, pageName, products, referer, siteSections, subCategory, userAgent, userId, visitorId
)
SELECT first_dt AS dt, products, count(*) AS views, count(DISTINCT visitorId) AS visitors
FROM views
GROUP BY first_dt, products
