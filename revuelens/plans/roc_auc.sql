WITH s AS (
  SELECT has_votes AS y, coalesce(length(text), 0)::DOUBLE / (coalesce(length(text), 0) + 500.0) AS score
  FROM review_splits WHERE split = 'test' AND has_votes IS NOT NULL
), g AS (
  SELECT score, count(*) FILTER (WHERE y) AS pos, count(*) FILTER (WHERE NOT y) AS neg FROM s GROUP BY score
), r AS (
  SELECT *, coalesce(sum(neg) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM g
)
SELECT CAST(coalesce(sum(pos), 0) AS BIGINT) AS n_pos, CAST(coalesce(sum(neg), 0) AS BIGINT) AS n_neg,
  CASE WHEN sum(pos) * sum(neg) > 0 THEN sum(pos * (below + neg / 2.0)) / (sum(pos)::DOUBLE * sum(neg)) END AS auc
FROM r
