SELECT * FROM kept_reviews
