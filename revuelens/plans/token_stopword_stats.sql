WITH stops AS (SELECT list(word) AS words FROM word_lexicon WHERE is_stop),
t AS (
  SELECT review_id, regexp_extract_all(coalesce(text, ''), '[\p{L}\p{M}\p{Nd}]+|[^\p{L}\p{M}\p{Nd}@WS@]') AS toks FROM kept_reviews
), c AS (
  SELECT review_id, len(toks) AS token_cnt, len(list_filter(toks, lambda x: list_contains(stops.words, lower(x)))) AS stopword_cnt
  FROM t, stops
)
SELECT review_id, CAST(token_cnt AS INTEGER) AS token_cnt, CAST(stopword_cnt AS INTEGER) AS stopword_cnt,
  floor((stopword_cnt * 200000 + greatest(token_cnt, 1))::DOUBLE / (greatest(token_cnt, 1) * 2)) / 100000.0 AS stopword_pct
FROM c
