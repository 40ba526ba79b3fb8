WITH s AS (SELECT split, min(date) AS lo, max(date) AS hi FROM review_splits WHERE date IS NOT NULL GROUP BY split),
g AS (
  SELECT 'train_before_test' AS "check",
    date_diff('microsecond', (SELECT hi FROM s WHERE split = 'train'), (SELECT lo FROM s WHERE split = 'test')) / 1e6 AS observed
  UNION ALL
  SELECT 'test_before_holdout',
    date_diff('microsecond', (SELECT hi FROM s WHERE split = 'test'), (SELECT lo FROM s WHERE split = 'holdout')) / 1e6
)
SELECT "check", observed, CASE WHEN observed > 0 THEN 'pass' ELSE 'warn' END AS status FROM g
