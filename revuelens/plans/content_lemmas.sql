WITH t AS (
  SELECT review_id, regexp_extract_all(lower(coalesce(text, '')), '\p{L}+') AS toks FROM kept_reviews
), tok AS (SELECT review_id, unnest(toks) AS tok, generate_subscripts(toks, 1) AS i FROM t),
hit AS (
  SELECT tok.review_id, list(l.lemma ORDER BY tok.i) AS lemmas
  FROM tok JOIN word_lexicon l ON tok.tok = l.word AND NOT l.is_stop AND l.pos IN ('NOUN', 'VERB', 'ADJ', 'ADV')
  GROUP BY tok.review_id
)
SELECT k.review_id, coalesce(h.lemmas, []::VARCHAR[]) AS lemmas FROM kept_reviews k LEFT JOIN hit h ON k.review_id = h.review_id
