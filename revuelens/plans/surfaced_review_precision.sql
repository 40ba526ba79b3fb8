WITH placed AS (
  SELECT has_votes, row_number() OVER (PARTITION BY business_id ORDER BY coalesce(length(text), 0) DESC, review_id) AS place
  FROM review_splits WHERE split = 'test' AND has_votes IS NOT NULL
)
SELECT shown::INTEGER AS shown, count(place) AS n_shown, count(place) FILTER (has_votes) AS n_quality,
  count(place) FILTER (has_votes) / nullif(count(place), 0)::DOUBLE AS precision
FROM range(1, 4) AS r(shown) LEFT JOIN placed ON place <= shown GROUP BY 1
