-- Shared building blocks of the reference SQL (DuckDB): kept reviews, their targets and splits.
kept_reviews AS (
  SELECT review_id, user_id, business_id, stars, useful, funny, cool, text, date
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY review_id
      ORDER BY (useful + funny + cool) DESC NULLS LAST, (text IS NOT NULL) DESC, (date IS NOT NULL) DESC,
               text DESC NULLS LAST, date DESC NULLS LAST, stars DESC NULLS LAST, useful DESC NULLS LAST,
               funny DESC NULLS LAST, cool DESC NULLS LAST, user_id DESC NULLS LAST, business_id DESC NULLS LAST
    ) AS copy_rank
    FROM reviews
  ) WHERE copy_rank = 1
),
review_votes AS (
  SELECT k.*, k.useful + k.funny + k.cool AS votes, b.review_count AS biz_review_count,
         floor(date_diff('microsecond', k.date, TIMESTAMP '2020-03-25 19:13:01') / 86400000000.0) AS age_days
  FROM kept_reviews k LEFT JOIN businesses b ON k.business_id = b.business_id
),
review_targets AS (
  SELECT *,
    CASE WHEN votes IS NULL OR date IS NULL THEN 0.0
         ELSE votes::DOUBLE / greatest(age_days, 1)::DOUBLE * 365 END AS votes_td
  FROM review_votes
),
review_labels AS (
  SELECT review_id, user_id, business_id, stars, useful, funny, cool, text, date, votes,
    votes > 0 AS has_votes,
    CASE WHEN votes IS NULL OR votes = 0 THEN 'zero' WHEN votes < 3 THEN 'low'
         WHEN votes < 10 THEN 'medium' ELSE 'high' END AS vote_level,
    votes_td,
    CASE WHEN votes_td::FLOAT = 0 THEN 'zero' WHEN votes_td::FLOAT < 3 THEN 'low'
         WHEN votes_td::FLOAT < 10 THEN 'medium' ELSE 'high' END AS vote_level_td,
    CASE WHEN biz_review_count > 0 THEN votes_td / biz_review_count::DOUBLE ELSE votes_td END AS votes_tdbd,
    row_number() OVER (ORDER BY date ASC NULLS FIRST, review_id) AS split_pos,
    count(*) OVER () AS split_n
  FROM review_targets
),
review_splits AS (
  SELECT * EXCLUDE (split_pos, split_n),
    CASE WHEN split_pos <= floor(split_n::DOUBLE * 0.70::DOUBLE) THEN 'train'
         WHEN split_pos <= floor(split_n::DOUBLE * 0.85::DOUBLE) THEN 'test'
         ELSE 'holdout' END AS split
  FROM review_labels
)
