WITH w AS (SELECT review_id, regexp_extract_all(coalesce(text, ''), '[^@WS@]+') AS words FROM kept_reviews)
SELECT review_id,
  CAST(len(list_filter(words, lambda x: regexp_full_match(x, '\p{Nd}+'))) AS INTEGER) AS num_cnt,
  CAST(len(list_filter(words, lambda x: regexp_matches(x, '[\p{Lu}\p{Lt}]') AND NOT regexp_matches(x, '\p{Ll}'))) AS INTEGER) AS uppercase_cnt,
  CAST(len(list_filter(words, lambda x: regexp_matches(x, '^[#@]'))) AS INTEGER) AS hashtag_cnt
FROM w
