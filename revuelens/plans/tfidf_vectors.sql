WITH stops AS (SELECT list(word) AS words FROM word_lexicon WHERE is_stop),
toks AS (
  SELECT r.review_id, r.split,
    list_filter(regexp_extract_all(lower(coalesce(r.text, '')), '[\p{L}\p{N}_]+'),
                lambda x: length(x) >= 2 AND NOT list_contains(stops.words, x)) AS t
  FROM review_splits r, stops
), terms AS (
  SELECT review_id, split, t || list_transform(range(1, len(t)), lambda i: t[i] || ' ' || t[i + 1]) AS terms FROM toks
), train AS (SELECT * FROM terms WHERE split = 'train'),
n AS (SELECT count(*) AS n_docs FROM train),
occ AS (SELECT review_id, unnest(terms) AS term FROM train),
stats AS (SELECT term, count(DISTINCT review_id) AS df, count(*) AS total FROM occ GROUP BY term),
vocab AS (
  SELECT stats.*, n.n_docs FROM stats, n WHERE df >= 2 AND df <= n.n_docs::DOUBLE * 0.95::DOUBLE
  ORDER BY total DESC, term LIMIT 10000
), tf AS (
  SELECT review_id, term, count(*) AS tf FROM (SELECT review_id, unnest(terms) AS term FROM terms) GROUP BY review_id, term
), raw AS (
  SELECT tf.review_id, tf.term, tf.tf * (ln((1 + v.n_docs)::DOUBLE / (1 + v.df)) + 1) AS raw
  FROM tf JOIN vocab v ON tf.term = v.term
)
SELECT review_id, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY review_id)) AS weight FROM raw
