SELECT *, 1 AS net FROM kept_reviews
