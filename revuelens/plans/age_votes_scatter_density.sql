WITH r AS (
  SELECT floor(date_diff('microsecond', date, TIMESTAMP '2021-02-01 00:00:00') / 86400000000.0) AS a, useful + funny + cool AS v
  FROM kept_reviews WHERE date IS NOT NULL AND useful + funny + cool IS NOT NULL
), e AS (SELECT min(a) AS alo, max(a) AS ahi, min(v) AS vlo, max(v) AS vhi FROM r)
SELECT CAST(CASE WHEN ahi = alo THEN 1 ELSE least(floor((a - alo) / ((ahi - alo) / 20.0)) + 1, 20) END AS INTEGER) AS age_bin,
  CAST(CASE WHEN vhi = vlo THEN 1 ELSE least(floor((v - vlo) / ((vhi - vlo) / 20.0)) + 1, 20) END AS INTEGER) AS votes_bin,
  count(*) AS n_reviews
FROM r, e GROUP BY 1, 2
