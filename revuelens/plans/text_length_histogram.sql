WITH r AS (
  SELECT useful + funny + cool > 0 AS has_votes, len(regexp_extract_all(coalesce(text, ''), '[^@WS@]+')) AS words
  FROM kept_reviews WHERE useful + funny + cool IS NOT NULL
), m AS (SELECT max(words)::DOUBLE AS m FROM r),
b AS (
  SELECT has_votes, CASE WHEN m.m = 0 THEN 1 ELSE least(floor(words / (m.m / 20)) + 1, 20) END AS bin, m.m / 20 AS w FROM r, m
)
SELECT has_votes, CAST(bin AS INTEGER) AS bin, (bin - 1) * any_value(w) AS lower, bin * any_value(w) AS upper, count(*) AS n_reviews
FROM b GROUP BY has_votes, bin
