-- uses: train_feature_values
WITH r AS (
  SELECT feature,
    rank() OVER (PARTITION BY feature ORDER BY value) + (count(*) OVER (PARTITION BY feature, value) - 1) / 2.0 AS rx,
    rank() OVER (PARTITION BY feature ORDER BY votes_td) + (count(*) OVER (PARTITION BY feature, votes_td) - 1) / 2.0 AS ry
  FROM train_feature_values
)
SELECT feature, count(*) AS n,
  CASE WHEN stddev_pop(rx) > 0 AND stddev_pop(ry) > 0 THEN covar_pop(rx, ry) / (stddev_pop(rx) * stddev_pop(ry)) END AS rho
FROM r GROUP BY feature
