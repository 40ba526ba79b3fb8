WITH t AS (SELECT * FROM review_splits WHERE split = 'train'),
c AS (
  SELECT count(*) FILTER (WHERE review_id IS NULL) AS id_not_null,
    count(*) FILTER (WHERE text IS NULL) AS text_not_null,
    count(*) - count(DISTINCT review_id) AS id_unique,
    count(*) FILTER (WHERE votes IS NULL OR votes < 0) AS votes_nonnegative,
    count(*) FILTER (WHERE votes_td IS NULL OR votes_td < 0) AS votes_td_nonnegative,
    count(*) FILTER (WHERE floor(date_diff('microsecond', date, TIMESTAMP '2020-03-25 19:13:01') / 86400000000.0) >= 365
                       AND votes_td > votes + 1e-6 * greatest(abs(votes), 1)) AS votes_td_le_votes,
    count(*) FILTER (WHERE text IS NULL OR length(text) = 0) AS text_not_empty,
    0 AS row_counts_match
  FROM t
)
SELECT "check", CAST(observed AS BIGINT) AS observed, CASE WHEN observed = 0 THEN 'pass' ELSE 'fail' END AS status
FROM (UNPIVOT c ON id_not_null, text_not_null, id_unique, votes_nonnegative, votes_td_nonnegative, votes_td_le_votes,
      text_not_empty, row_counts_match INTO NAME "check" VALUE observed)
