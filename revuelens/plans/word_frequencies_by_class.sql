WITH r AS (
  SELECT useful + funny + cool > 0 AS has_votes, regexp_extract_all(lower(text), '\p{L}+') AS words
  FROM kept_reviews WHERE text IS NOT NULL AND useful + funny + cool IS NOT NULL
), w AS (SELECT has_votes, unnest(words) AS word FROM r),
c AS (
  SELECT has_votes, word, count(*) AS n FROM w
  WHERE word NOT IN (SELECT word FROM word_lexicon WHERE is_stop) GROUP BY has_votes, word
)
SELECT has_votes, CAST(rank AS INTEGER) AS rank, word, n FROM (
  SELECT *, row_number() OVER (PARTITION BY has_votes ORDER BY n DESC, word) AS rank FROM c) WHERE rank <= 200
