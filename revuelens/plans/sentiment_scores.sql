WITH t AS (
  SELECT review_id, regexp_extract_all(lower(coalesce(text, '')), '\p{L}+') AS toks FROM kept_reviews
), tok AS (
  SELECT review_id, unnest(toks) AS tok, generate_subscripts(toks, 1) AS i FROM t
), lexed AS (
  SELECT tok.review_id, tok.i, l.polarity, l.subjectivity, l.intensity, l.is_negation,
    lag(l.intensity) OVER (PARTITION BY tok.review_id ORDER BY tok.i) AS p_int,
    lag(l.is_negation) OVER (PARTITION BY tok.review_id ORDER BY tok.i) AS p_neg,
    lag(l.is_negation, 2) OVER (PARTITION BY tok.review_id ORDER BY tok.i) AS p2_neg
  FROM tok LEFT JOIN sentiment_lexicon l ON tok.tok = l.word
), scored AS (
  SELECT review_id, polarity, subjectivity, is_negation,
    (p_int IS NOT NULL AND p_int <> 1) AS boosted, p_int, p_neg, p2_neg
  FROM lexed
), hits AS (
  SELECT review_id,
    greatest(-1.0::DOUBLE, least(1.0::DOUBLE,
      CASE WHEN coalesce(p_neg, false) OR (boosted AND coalesce(p2_neg, false))
           THEN polarity * CASE WHEN boosted THEN p_int ELSE 1.0::DOUBLE END * -0.5::DOUBLE
           ELSE polarity * CASE WHEN boosted THEN p_int ELSE 1.0::DOUBLE END END)) AS p,
    greatest(0.0::DOUBLE, least(1.0::DOUBLE, subjectivity * CASE WHEN boosted THEN p_int ELSE 1.0::DOUBLE END)) AS s
  FROM scored
  WHERE polarity IS NOT NULL AND NOT is_negation AND (polarity <> 0 OR subjectivity <> 0)
), agg AS (SELECT review_id, avg(p) AS polarity, avg(s) AS subjectivity, count(*) AS n FROM hits GROUP BY review_id)
SELECT k.review_id, coalesce(a.polarity, 0.0) AS polarity, coalesce(a.subjectivity, 0.0) AS subjectivity,
  CAST(coalesce(a.n, 0) AS INTEGER) AS n_matched
FROM kept_reviews k LEFT JOIN agg a ON k.review_id = a.review_id
