SELECT split, count(*) AS n_reviews, min(date) AS first_date, max(date) AS last_date FROM review_splits GROUP BY split
