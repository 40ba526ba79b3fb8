WITH monthly AS (
  SELECT user_id, date_trunc('month', date) AS month, count(*) AS n_reviews,
    coalesce(sum(useful + funny + cool), 0)::BIGINT AS votes
  FROM kept_reviews WHERE date IS NOT NULL GROUP BY 1, 2
)
SELECT *, (sum(n_reviews) OVER w)::BIGINT AS reviews_to_date, (sum(votes) OVER w)::BIGINT AS votes_to_date
FROM monthly WINDOW w AS (PARTITION BY user_id ORDER BY month)
