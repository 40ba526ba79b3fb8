WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY crawled_at DESC, useful DESC NULLS LAST,
                                 cool DESC NULLS LAST, funny DESC NULLS LAST) AS rn
    FROM vote_refresh) WHERE rn = 1
)
SELECT k.review_id, k.user_id, k.business_id, k.stars,
  CASE WHEN l.review_id IS NOT NULL THEN l.useful ELSE k.useful END AS useful,
  CASE WHEN l.review_id IS NOT NULL THEN coalesce(l.funny, k.funny) ELSE k.funny END AS funny,
  CASE WHEN l.review_id IS NOT NULL THEN l.cool ELSE k.cool END AS cool,
  k.text, k.date, l.crawled_at AS votes_updated_at
FROM kept_reviews k LEFT JOIN latest l ON k.review_id = l.review_id
