SELECT a.review_id, a.business_id,
  CASE WHEN a.date IS NULL THEN NULL ELSE (SELECT count(*) FROM kept_reviews b WHERE b.business_id = a.business_id AND b.date < a.date) END AS prior_reviews,
  CASE WHEN a.date IS NULL THEN NULL ELSE (SELECT avg(b.stars) FROM kept_reviews b WHERE b.business_id = a.business_id AND b.date < a.date) END AS prior_avg_stars
FROM kept_reviews a
