-- uses: train_feature_values
WITH a AS (
  SELECT feature, count(*) AS n,
    CASE WHEN stddev_pop(value) > 0 AND stddev_pop(votes_td) > 0 THEN covar_pop(value, votes_td) / (stddev_pop(value) * stddev_pop(votes_td)) END AS r
  FROM train_feature_values GROUP BY feature
)
SELECT feature, n, r, CASE WHEN abs(r) < 1 AND n >= 3 THEN r * r / (1 - r * r) * (n - 2) END AS f_score FROM a
