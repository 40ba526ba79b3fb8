-- uses: train_feature_values
WITH v AS (SELECT * FROM train_feature_values WHERE has_votes IS NOT NULL),
b AS (
  SELECT feature, has_votes AS y,
    CASE WHEN max(value) OVER (PARTITION BY feature) = min(value) OVER (PARTITION BY feature) THEN 1
         ELSE least(floor((value - min(value) OVER (PARTITION BY feature))
                          / ((max(value) OVER (PARTITION BY feature) - min(value) OVER (PARTITION BY feature)) / 10.0)) + 1, 10) END AS xb
  FROM v
), cells AS (SELECT feature, xb, y, count(*) AS nxy FROM b GROUP BY feature, xb, y),
m AS (
  SELECT *, sum(nxy) OVER (PARTITION BY feature) AS n, sum(nxy) OVER (PARTITION BY feature, xb) AS nx,
    sum(nxy) OVER (PARTITION BY feature, y) AS ny FROM cells
)
SELECT feature, CAST(any_value(n) AS BIGINT) AS n, sum(nxy::DOUBLE / n * ln(nxy::DOUBLE * n / (nx * ny))) AS mi FROM m GROUP BY feature
