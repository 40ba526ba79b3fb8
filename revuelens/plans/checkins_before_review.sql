WITH items AS (
  SELECT business_id, try_strptime(trim(item), '%Y-%m-%d %H:%M:%S') AS t
  FROM (SELECT business_id, unnest(string_split(date, ',')) AS item FROM checkins)
), tot AS (SELECT c.business_id, count(i.t) AS total FROM checkins c LEFT JOIN items i ON c.business_id = i.business_id GROUP BY c.business_id)
SELECT k.review_id, k.business_id,
  CASE WHEN k.date IS NULL THEN NULL ELSE (SELECT count(*) FROM items i WHERE i.business_id = k.business_id AND i.t < k.date) END AS checkins_before,
  tot.total AS checkins_total
FROM kept_reviews k JOIN tot ON k.business_id = tot.business_id
