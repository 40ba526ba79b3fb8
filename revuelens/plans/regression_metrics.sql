WITH s AS (
  SELECT votes_td AS y, len(regexp_extract_all(coalesce(text, ''), '[^@WS@]+')) / 50.0 AS p
  FROM review_splits WHERE split = 'test'
)
SELECT count(*) AS n,
  CASE WHEN var_pop(y) > 0 THEN 1 - sum((y - p) * (y - p)) / (var_pop(y) * count(*)) END AS r2,
  avg(abs(y - p)) AS mae,
  CASE WHEN var_pop(y) > 0 THEN 1 - var_pop(y - p) / var_pop(y) END AS explained_variance
FROM s
