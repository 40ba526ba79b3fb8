WITH r AS (
  SELECT rank() OVER (PARTITION BY business_id ORDER BY votes_td DESC)::DOUBLE AS a,
    rank() OVER (PARTITION BY business_id ORDER BY coalesce(length(text), 0)::DOUBLE / (coalesce(length(text), 0) + 500.0) DESC)::DOUBLE AS p,
    count(*) OVER (PARTITION BY business_id)::DOUBLE AS size
  FROM review_splits WHERE split IN ('train', 'test')
), k AS (
  SELECT 'rank' AS kind, a, p FROM r UNION ALL SELECT 'rank_pct', a / size, p / size FROM r
)
SELECT kind, count(*) AS n, avg(abs(a - p)) AS mae, sqrt(avg((a - p) * (a - p))) AS rmse,
  CASE WHEN var_pop(a) > 0 THEN 1 - sum((a - p) * (a - p)) / (var_pop(a) * count(*)) END AS r2
FROM k GROUP BY kind
