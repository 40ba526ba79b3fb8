SELECT k.review_id, k.user_id, m.member_since, m.review_count, m.fans, m.average_stars
FROM kept_reviews k LEFT JOIN members m ON k.user_id = m.user_id
