SELECT DISTINCT * FROM reviews
WHERE review_id IS NOT NULL AND user_id IS NOT NULL AND business_id IS NOT NULL AND stars IS NOT NULL AND NOT isnan(stars)
  AND useful IS NOT NULL AND funny IS NOT NULL AND cool IS NOT NULL AND text IS NOT NULL AND date IS NOT NULL
