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
),
weights AS (SELECT review_id, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY review_id)) AS weight FROM raw),
v AS (SELECT count(*) AS v FROM vocab),
lab AS (SELECT review_id, has_votes FROM review_splits WHERE split = 'train' AND has_votes IS NOT NULL),
tw AS (SELECT w.*, lab.has_votes FROM weights w JOIN lab ON w.review_id = lab.review_id),
per_term AS (
  SELECT vocab.term, coalesce(sum(tw.weight) FILTER (WHERE tw.has_votes), 0) AS wt,
         coalesce(sum(tw.weight) FILTER (WHERE NOT tw.has_votes), 0) AS wf
  FROM vocab LEFT JOIN tw ON vocab.term = tw.term GROUP BY vocab.term
), tot AS (
  SELECT coalesce(sum(weight) FILTER (WHERE has_votes), 0) AS tt, coalesce(sum(weight) FILTER (WHERE NOT has_votes), 0) AS tf FROM tw
), pri AS (SELECT count(*) FILTER (WHERE has_votes) AS nt, count(*) FILTER (WHERE NOT has_votes) AS nf FROM lab),
theta AS (
  SELECT per_term.term, ln((wt + 1) / (tt + v.v)) - ln((wf + 1) / (tf + v.v)) AS dl FROM per_term, tot, v
), scored AS (
  SELECT weights.review_id, sum(weights.weight * theta.dl) AS s FROM weights JOIN theta ON weights.term = theta.term GROUP BY weights.review_id
)
SELECT r.review_id,
  round(1 / (1 + exp(-(ln(pri.nt::DOUBLE / (pri.nt + pri.nf)) - ln(pri.nf::DOUBLE / (pri.nt + pri.nf)) + coalesce(scored.s, 0.0)))), 4) AS nb_prob
FROM review_splits r CROSS JOIN pri LEFT JOIN scored ON r.review_id = scored.review_id
