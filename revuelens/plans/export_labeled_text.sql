SELECT review_id, split,
  CASE WHEN has_votes THEN '__label__True' ELSE '__label__False' END || ' ' ||
  array_to_string(list_filter(list_transform(regexp_extract_all(coalesce(text, ''), '(?:\p{L}\p{M}*)+'), lambda x: lower(x)),
                              lambda x: length(x) BETWEEN 2 AND 15), ' ') AS line
FROM review_splits WHERE has_votes IS NOT NULL
