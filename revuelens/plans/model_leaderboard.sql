WITH base AS (SELECT * FROM review_splits WHERE split = 'test' AND has_votes IS NOT NULL),
s AS (
  SELECT 'length' AS model, has_votes AS y, coalesce(length(text), 0)::DOUBLE / (coalesce(length(text), 0) + 500.0) AS score FROM base
  UNION ALL SELECT 'stars', has_votes, CASE WHEN stars IS NULL THEN 0.5 ELSE (5 - stars) / 4.0 END FROM base
  UNION ALL SELECT 'constant', has_votes, 0.5 FROM base
), acc AS (SELECT model, avg(CASE WHEN (score > 0.5) = y THEN 1.0 ELSE 0.0 END) AS accuracy FROM s GROUP BY model),
g AS (SELECT model, score, count(*) FILTER (WHERE y) AS pos, count(*) FILTER (WHERE NOT y) AS neg FROM s GROUP BY model, score),
r AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY model ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM g),
a AS (SELECT model, sum(pos * (below + neg / 2.0)) / (sum(pos)::DOUBLE * sum(neg)) AS auc FROM r GROUP BY model)
SELECT acc.model, acc.accuracy, a.auc, CAST(row_number() OVER (ORDER BY a.auc DESC NULLS LAST, acc.model) AS INTEGER) AS place
FROM acc JOIN a ON acc.model = a.model
