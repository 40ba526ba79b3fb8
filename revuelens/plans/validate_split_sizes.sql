WITH s AS (SELECT * FROM (VALUES ('train'), ('test'), ('holdout')) t(split)),
c AS (SELECT s.split, count(r.review_id) AS n FROM s LEFT JOIN review_splits r ON r.split = s.split GROUP BY s.split),
t AS (SELECT sum(n) AS total FROM c)
SELECT 'rows_total' AS "check", total::DOUBLE AS observed, CASE WHEN total < 0 THEN 'fail' ELSE 'pass' END AS status FROM t
UNION ALL
SELECT 'share_' || split, CASE WHEN total > 0 THEN 100.0 * n / total ELSE 0.0 END,
  CASE WHEN n = 0 THEN 'fail'
       WHEN split = 'train' AND 100.0 * n / total > 65 AND 100.0 * n / total < 75 THEN 'pass'
       WHEN split <> 'train' AND 100.0 * n / total > 12 AND 100.0 * n / total < 18 THEN 'pass'
       ELSE 'warn' END
FROM c, t
