SELECT review_id, business_id, votes_td,
  CAST(rank() OVER (PARTITION BY business_id ORDER BY votes_td DESC) AS INTEGER) AS actual_rank,
  rank() OVER (PARTITION BY business_id ORDER BY votes_td DESC) / count(*) OVER (PARTITION BY business_id)::DOUBLE AS actual_rank_pct
FROM review_splits WHERE split IN ('train', 'test')
