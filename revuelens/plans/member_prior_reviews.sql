SELECT a.review_id, a.user_id,
  CASE WHEN a.date IS NULL THEN NULL ELSE (SELECT count(*) FROM kept_reviews b WHERE b.user_id = a.user_id AND b.date < a.date) END AS prior_reviews,
  CAST(floor(date_diff('microsecond', (SELECT max(b.date) FROM kept_reviews b WHERE b.user_id = a.user_id AND b.date < a.date), a.date) / 86400000000.0) AS INTEGER) AS days_since_previous
FROM kept_reviews a
