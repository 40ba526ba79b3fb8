WITH s AS (
  SELECT has_votes AS y, (coalesce(length(text), 0)::DOUBLE / (coalesce(length(text), 0) + 500.0)) > 0.5 AS p
  FROM review_splits WHERE split = 'test' AND has_votes IS NOT NULL
), c AS (
  SELECT count(*) FILTER (WHERE y AND p) AS tp, count(*) FILTER (WHERE NOT y AND p) AS fp,
         count(*) FILTER (WHERE y AND NOT p) AS fn, count(*) FILTER (WHERE NOT y AND NOT p) AS tn FROM s
), m AS (
  SELECT *, tp + fp + fn + tn AS n, tp + fn AS st, tn + fp AS sf,
    CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fp) END AS pt,
    CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fn) END AS rt,
    CASE WHEN tn + fn = 0 THEN 0.0 ELSE tn::DOUBLE / (tn + fn) END AS pf,
    CASE WHEN tn + fp = 0 THEN 0.0 ELSE tn::DOUBLE / (tn + fp) END AS rf
  FROM c
), f AS (
  SELECT *, CASE WHEN pt + rt = 0 THEN 0.0 ELSE 2 * pt * rt / (pt + rt) END AS ft,
            CASE WHEN pf + rf = 0 THEN 0.0 ELSE 2 * pf * rf / (pf + rf) END AS ff FROM m
)
SELECT 'true' AS label, pt AS precision, rt AS recall, ft AS f1, st AS support FROM f
UNION ALL SELECT 'false', pf, rf, ff, sf FROM f
UNION ALL SELECT 'macro avg', (pt + pf) / 2, (rt + rf) / 2, (ft + ff) / 2, n FROM f
UNION ALL SELECT 'weighted avg', CASE WHEN n = 0 THEN 0.0 ELSE (pt * st + pf * sf) / n END,
  CASE WHEN n = 0 THEN 0.0 ELSE (rt * st + rf * sf) / n END, CASE WHEN n = 0 THEN 0.0 ELSE (ft * st + ff * sf) / n END, n FROM f
UNION ALL SELECT 'accuracy', NULL, NULL, CASE WHEN n = 0 THEN 0.0 ELSE (tp + tn)::DOUBLE / n END, n FROM f
