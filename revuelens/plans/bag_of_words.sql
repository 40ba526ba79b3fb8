WITH t AS (
  SELECT review_id, split, regexp_extract_all(lower(coalesce(text, '')), '\p{L}+') AS toks FROM review_splits
), tok AS (SELECT review_id, split, unnest(toks) AS tok FROM t),
lem AS (
  SELECT tok.review_id, tok.split, l.lemma AS term
  FROM tok JOIN word_lexicon l ON tok.tok = l.word AND NOT l.is_stop AND l.pos IN ('NOUN', 'VERB', 'ADJ', 'ADV')
), n AS (SELECT count(*) AS n_docs FROM review_splits WHERE split = 'train'),
stats AS (SELECT term, count(DISTINCT review_id) AS df FROM lem WHERE split = 'train' GROUP BY term),
dict AS (
  SELECT stats.term FROM stats, n WHERE df >= 5 AND df <= n.n_docs::DOUBLE * 0.5::DOUBLE
  ORDER BY df DESC, term LIMIT 100000
)
SELECT lem.review_id, lem.term, CAST(count(*) AS INTEGER) AS n FROM lem JOIN dict ON lem.term = dict.term GROUP BY lem.review_id, lem.term
