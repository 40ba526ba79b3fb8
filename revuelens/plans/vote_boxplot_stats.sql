WITH r AS (
  SELECT stars, useful + funny + cool AS votes FROM kept_reviews
  WHERE stars IS NOT NULL AND NOT isnan(stars) AND useful + funny + cool IS NOT NULL
), q AS (
  SELECT stars, count(*) AS n, quantile_cont(votes, 0.25) AS q1, quantile_cont(votes, 0.5) AS median,
    quantile_cont(votes, 0.75) AS q3 FROM r GROUP BY stars
)
SELECT q.stars, q.n, q.q1, q.median, q.q3, q.q3 - q.q1 AS iqr,
  min(r.votes) FILTER (WHERE r.votes >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
  max(r.votes) FILTER (WHERE r.votes <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker,
  count(*) FILTER (WHERE r.votes < q.q1 - 1.5 * (q.q3 - q.q1) OR r.votes > q.q3 + 1.5 * (q.q3 - q.q1)) AS n_outliers
FROM q JOIN r ON q.stars = r.stars GROUP BY q.stars, q.n, q.q1, q.median, q.q3
