-- uses: zscore_outlier_filter
WITH r AS (
  SELECT k.review_id, k.useful + k.funny + k.cool AS votes, b.review_count AS biz_review_count,
    CAST(floor(date_diff('microsecond', k.date, TIMESTAMP '2021-02-01 00:00:00') / 86400000000.0) AS INTEGER) AS age_days
  FROM kept_reviews k JOIN businesses b ON k.business_id = b.business_id
), f AS (SELECT 'all' AS subset, * FROM r WHERE votes IS NOT NULL AND biz_review_count IS NOT NULL AND age_days IS NOT NULL
         UNION ALL SELECT 'no_outliers', * FROM zscore_outlier_filter)
SELECT subset, 'age_days' AS col_a, 'biz_review_count' AS col_b, count(*) AS n,
  CASE WHEN stddev_pop(age_days) * stddev_pop(biz_review_count) > 0 THEN covar_pop(age_days, biz_review_count) / (stddev_pop(age_days) * stddev_pop(biz_review_count)) END AS pearson
FROM f GROUP BY subset
UNION ALL
SELECT subset, 'age_days', 'votes', count(*),
  CASE WHEN stddev_pop(age_days) * stddev_pop(votes) > 0 THEN covar_pop(age_days, votes) / (stddev_pop(age_days) * stddev_pop(votes)) END
FROM f GROUP BY subset
UNION ALL
SELECT subset, 'biz_review_count', 'votes', count(*),
  CASE WHEN stddev_pop(biz_review_count) * stddev_pop(votes) > 0 THEN covar_pop(biz_review_count, votes) / (stddev_pop(biz_review_count) * stddev_pop(votes)) END
FROM f GROUP BY subset
