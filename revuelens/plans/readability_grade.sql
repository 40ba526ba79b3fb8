WITH w AS (
  SELECT review_id,
    regexp_extract_all(coalesce(text, ''), '[^@WS@]*[\p{L}\p{N}][^@WS@]*') AS lex,
    string_split_regex(coalesce(text, ''), '[.!?]+') AS pieces
  FROM kept_reviews
), c AS (
  SELECT review_id, len(lex) AS lexicon_cnt,
    len(list_filter(pieces, lambda p: len(regexp_extract_all(p, '[^@WS@]*[\p{L}\p{N}][^@WS@]*')) > 2)) AS long_pieces,
    coalesce(list_sum(list_transform(lex, lambda x: CASE WHEN regexp_matches(x, '\p{L}')
         THEN greatest(len(regexp_extract_all(lower(x), '[aeiouy@VOWELS@]+')), 1) ELSE 0 END)), 0) AS syllable_cnt
  FROM w
), s AS (
  SELECT *, CASE WHEN lexicon_cnt > 0 THEN greatest(long_pieces, 1) ELSE 0 END AS sentence_cnt FROM c
)
SELECT review_id, CAST(sentence_cnt AS INTEGER) AS sentence_cnt, CAST(lexicon_cnt AS INTEGER) AS lexicon_cnt,
  CAST(syllable_cnt AS INTEGER) AS syllable_cnt,
  CASE WHEN lexicon_cnt > 0 THEN 0.39::DOUBLE * lexicon_cnt / sentence_cnt + 11.8::DOUBLE * syllable_cnt / lexicon_cnt - 15.59::DOUBLE
       ELSE 0.0 END AS grade_level
FROM s
