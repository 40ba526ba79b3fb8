SELECT review_id,
  list_filter(list_transform(regexp_extract_all(coalesce(text, ''), '(?:\p{L}\p{M}*)+'), lambda x: lower(x)),
              lambda x: length(x) BETWEEN 2 AND 15) AS tokens
FROM kept_reviews
