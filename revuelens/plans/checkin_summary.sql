WITH items AS (
  SELECT business_id, try_strptime(trim(item), '%Y-%m-%d %H:%M:%S') AS t
  FROM (SELECT business_id, unnest(string_split(date, ',')) AS item FROM checkins)
)
SELECT c.business_id, CAST(count(i.t) AS INTEGER) AS num_checkins, min(i.t) AS checkin_min, max(i.t) AS checkin_max
FROM checkins c LEFT JOIN items i ON c.business_id = i.business_id
GROUP BY c.business_id
