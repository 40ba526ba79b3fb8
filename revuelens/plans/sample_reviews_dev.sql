SELECT * FROM kept_reviews ORDER BY review_id LIMIT 10000
