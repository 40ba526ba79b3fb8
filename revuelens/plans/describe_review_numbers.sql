WITH v AS (
  SELECT * FROM (UNPIVOT (
    SELECT stars::DOUBLE AS stars, useful::DOUBLE AS useful, funny::DOUBLE AS funny, cool::DOUBLE AS cool,
      (useful + funny + cool)::DOUBLE AS votes, length(text)::DOUBLE AS text_chars FROM kept_reviews)
  ON stars, useful, funny, cool, votes, text_chars INTO NAME measure VALUE value)
), m AS (SELECT * FROM (VALUES ('stars'), ('useful'), ('funny'), ('cool'), ('votes'), ('text_chars')) t(measure)),
s AS (
  SELECT measure, count(*) AS n, avg(value) AS mean, CASE WHEN count(*) >= 2 THEN stddev_samp(value) END AS std,
    min(value) AS min, quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50,
    quantile_cont(value, 0.75) AS q75, max(value) AS max
  FROM v WHERE NOT isnan(value) GROUP BY measure
)
SELECT m.measure, coalesce(s.n, 0) AS n, s.mean, s.std, s.min, s.q25, s.q50, s.q75, s.max FROM m LEFT JOIN s ON m.measure = s.measure
