-- uses: business_counters_asof_review, checkins_before_review
SELECT year(k.date)::INTEGER AS year, count(*) AS n_reviews, avg(checkins_before) AS mean_actual,
  avg(biz_checkin_count_td) AS mean_rewound, avg(abs(biz_checkin_count_td - checkins_before)) AS mae
FROM kept_reviews k JOIN business_counters_asof_review b USING (review_id) JOIN checkins_before_review c USING (review_id)
WHERE k.date IS NOT NULL GROUP BY 1
