WITH items AS (
  SELECT business_id, count(try_strptime(trim(item), '%Y-%m-%d %H:%M:%S')) AS num_checkins
  FROM (SELECT business_id, unnest(string_split(date, ',')) AS item FROM checkins) GROUP BY business_id
), j AS (
  SELECT k.review_id, k.business_id, k.date, b.review_count, c.num_checkins,
    greatest(floor(date_diff('microsecond', TIMESTAMP '2004-07-01 00:00:00', TIMESTAMP '2020-03-25 19:13:01') / 86400000000.0), 1) AS total_days,
    greatest(floor(date_diff('microsecond', TIMESTAMP '2004-07-01 00:00:00', k.date) / 86400000000.0), 1) AS elapsed
  FROM kept_reviews k JOIN businesses b ON k.business_id = b.business_id LEFT JOIN items c ON k.business_id = c.business_id
)
SELECT review_id, business_id,
  CASE WHEN review_count IS NULL OR date IS NULL THEN 0.0 ELSE review_count::DOUBLE / total_days * elapsed END AS biz_review_count_td,
  CASE WHEN num_checkins IS NULL OR date IS NULL THEN 0.0 ELSE num_checkins::DOUBLE / total_days * elapsed END AS biz_checkin_count_td
FROM j
