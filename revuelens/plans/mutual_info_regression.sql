-- uses: train_feature_values
WITH b AS (
  SELECT feature,
    CASE WHEN max(value) OVER (PARTITION BY feature) = min(value) OVER (PARTITION BY feature) THEN 1
         ELSE least(floor((value - min(value) OVER (PARTITION BY feature))
                          / ((max(value) OVER (PARTITION BY feature) - min(value) OVER (PARTITION BY feature)) / 10.0)) + 1, 10) END AS xb,
    CASE WHEN max(votes_td) OVER (PARTITION BY feature) = min(votes_td) OVER (PARTITION BY feature) THEN 1
         ELSE least(floor((votes_td - min(votes_td) OVER (PARTITION BY feature))
                          / ((max(votes_td) OVER (PARTITION BY feature) - min(votes_td) OVER (PARTITION BY feature)) / 10.0)) + 1, 10) END AS yb
  FROM train_feature_values
), cells AS (SELECT feature, xb, yb, count(*) AS nxy FROM b GROUP BY feature, xb, yb),
m AS (
  SELECT *, sum(nxy) OVER (PARTITION BY feature) AS n, sum(nxy) OVER (PARTITION BY feature, xb) AS nx,
    sum(nxy) OVER (PARTITION BY feature, yb) AS ny FROM cells
)
SELECT feature, CAST(any_value(n) AS BIGINT) AS n, sum(nxy::DOUBLE / n * ln(nxy::DOUBLE * n / (nx * ny))) AS mi FROM m GROUP BY feature
