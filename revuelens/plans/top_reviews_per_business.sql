WITH m AS (
  SELECT user_id, member_since, review_count FROM members
), r AS (
  SELECT s.review_id, s.business_id, s.votes_td, s.user_id, s.date,
    rank() OVER (PARTITION BY s.business_id ORDER BY s.votes_td DESC) AS rnk
  FROM review_splits s
)
SELECT r.business_id, r.review_id, CAST(r.rnk AS INTEGER) AS rank, r.votes_td,
  CASE WHEN m.user_id IS NULL THEN NULL
       WHEN m.review_count IS NULL OR r.date IS NULL OR m.member_since IS NULL THEN 0.0
       ELSE m.review_count::DOUBLE
            / greatest(floor(date_diff('microsecond', m.member_since - INTERVAL 24 HOURS, TIMESTAMP '2020-03-25 19:13:01') / 86400000000.0), 1)
            * greatest(floor(date_diff('microsecond', m.member_since - INTERVAL 24 HOURS, r.date) / 86400000000.0), 1) END AS user_review_count_td
FROM r LEFT JOIN m ON r.user_id = m.user_id
WHERE r.rnk <= 3
