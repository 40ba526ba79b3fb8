WITH w AS (SELECT review_id, text, regexp_extract_all(coalesce(text, ''), '[^@WS@]+') AS words FROM kept_reviews)
SELECT review_id, CAST(len(words) AS INTEGER) AS word_cnt, CAST(coalesce(length(text), 0) AS INTEGER) AS character_cnt,
  CASE WHEN len(words) > 0 THEN list_sum(list_transform(words, lambda x: length(x)))::DOUBLE / len(words) ELSE 0.0 END AS avg_word_len
FROM w
