-- uses: member_profile
SELECT k.review_id, k.user_id,
  CAST(CASE WHEN k.date IS NULL THEN 0 ELSE len(list_filter(p.elite_years, lambda y: y <= year(k.date))) END AS INTEGER) AS elite_count_asof,
  CAST(coalesce(year(k.date) - list_max(list_filter(p.elite_years, lambda y: y <= year(k.date))), 100) AS INTEGER) AS years_since_elite_asof
FROM kept_reviews k JOIN member_profile p ON k.user_id = p.user_id
