SELECT k.business_id, count(*) AS n_reviews, avg(k.stars) AS avg_stars,
  CAST(coalesce(sum(k.useful + k.funny + k.cool), 0) AS BIGINT) AS total_votes,
  count(*) FILTER (WHERE k.useful + k.funny + k.cool > 0) AS n_voted,
  min(k.date) AS first_review, max(k.date) AS last_review, any_value(b.review_count) AS snapshot_review_count
FROM kept_reviews k LEFT JOIN businesses b ON k.business_id = b.business_id
GROUP BY k.business_id
