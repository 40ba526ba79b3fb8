WITH r AS (
  SELECT useful + funny + cool > 0 AS has_votes,
    floor(date_diff('microsecond', date, TIMESTAMP '2021-02-01 00:00:00') / 86400000000.0) / 365.0 AS age
  FROM kept_reviews WHERE date IS NOT NULL AND useful + funny + cool IS NOT NULL
), g AS (
  SELECT has_votes, count(*) AS n, stddev_samp(age) AS s, min(age) AS lo, max(age) AS hi FROM r GROUP BY has_votes
  HAVING count(*) >= 2 AND stddev_samp(age) > 0
), grid AS (
  SELECT has_votes, n, s * pow(n, -0.2) AS h, p AS point, lo + (hi - lo) * p / 49.0 AS x
  FROM g, range(0, 50) t(p)
)
SELECT grid.has_votes, CAST(grid.point AS INTEGER) AS point, grid.x AS age_years,
  sum(exp(-((grid.x - r.age) / grid.h) * ((grid.x - r.age) / grid.h) / 2)) / (any_value(grid.n) * any_value(grid.h) * sqrt(2 * pi())) AS density
FROM grid JOIN r ON grid.has_votes = r.has_votes GROUP BY grid.has_votes, grid.point, grid.x
