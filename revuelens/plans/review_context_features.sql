-- uses: member_profile
SELECT k.review_id, k.stars - m.average_stars AS star_delta_user, k.stars - b.stars AS star_delta_business,
  CAST(floor(date_diff('microsecond', m.member_since, k.date) / 86400000000.0) AS INTEGER) AS user_days_active,
  CAST(CASE WHEN p.elite_max > 0 AND len(p.elite_years) > 0 THEN 2020 - p.elite_max ELSE 100 END AS INTEGER) AS years_since_elite
FROM kept_reviews k LEFT JOIN members m ON k.user_id = m.user_id LEFT JOIN member_profile p ON k.user_id = p.user_id
  LEFT JOIN businesses b ON k.business_id = b.business_id
