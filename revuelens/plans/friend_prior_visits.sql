WITH friends AS (
  SELECT DISTINCT user_id, trim(item) AS friend
  FROM (SELECT user_id, unnest(string_split(friends, ',')) AS item FROM members WHERE friends <> 'None')
  WHERE trim(item) <> '' AND trim(item) <> user_id
),
earlier_visits AS (
  SELECT r.review_id, v.user_id AS friend, v.stars
  FROM kept_reviews r JOIN friends f ON r.user_id = f.user_id
  JOIN kept_reviews v ON v.user_id = f.friend AND v.business_id = r.business_id AND v.date < r.date
)
SELECT r.review_id, CASE WHEN r.date IS NOT NULL THEN count(DISTINCT e.friend) END AS friends_before, avg(e.stars) AS friend_avg_stars
FROM kept_reviews r LEFT JOIN earlier_visits e ON r.review_id = e.review_id
GROUP BY r.review_id, r.date
