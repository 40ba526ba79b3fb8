SELECT business_id, date_trunc('month', date) AS month, count(*) AS n_reviews,
  CAST(coalesce(sum(useful + funny + cool), 0) AS BIGINT) AS total_votes, avg(stars) AS avg_stars
FROM kept_reviews WHERE date IS NOT NULL GROUP BY 1, 2
