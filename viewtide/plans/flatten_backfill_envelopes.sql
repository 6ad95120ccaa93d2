-- Distinct replay envelopes flattened to one row per event with the visit context.
WITH d AS (SELECT DISTINCT * FROM tracking_envelopes),
e AS (SELECT d.*, unnest(range(len(events))) AS i FROM d)
SELECT source_file, arrival_ts, record_key, account, CAST(i AS INTEGER) AS event_index,
       events[i + 1].name AS name,
       context['userAgent'] AS userAgent, context['ipaddress'] AS ipaddress, context['visitorId'] AS visitorId,
       context['userId'] AS userId, context['referer'] AS referer,
       events[i + 1].properties['pageName'] AS pageName,
       events[i + 1].properties['core:productView'] AS coreProductView,
       events[i + 1].properties['category'] AS category,
       events[i + 1].properties['subCategory'] AS subCategory,
       events[i + 1].properties['siteSections'] AS siteSections,
       events[i + 1].properties['genre'] AS genre,
       events[i + 1].properties['genreId'] AS genreId,
       events[i + 1].properties['products'] AS products
FROM e
