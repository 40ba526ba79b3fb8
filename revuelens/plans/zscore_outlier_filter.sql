WITH r AS (
  SELECT k.review_id, k.useful + k.funny + k.cool AS votes, b.review_count AS biz_review_count,
    CAST(floor(date_diff('microsecond', k.date, TIMESTAMP '2021-02-01 00:00:00') / 86400000000.0) AS INTEGER) AS age_days
  FROM kept_reviews k JOIN businesses b ON k.business_id = b.business_id
), f AS (SELECT * FROM r WHERE votes IS NOT NULL AND biz_review_count IS NOT NULL AND age_days IS NOT NULL),
s AS (SELECT avg(votes) AS mv, stddev_pop(votes) AS sv, avg(biz_review_count) AS mb, stddev_pop(biz_review_count) AS sb,
             avg(age_days) AS ma, stddev_pop(age_days) AS sa FROM f)
SELECT review_id, votes, biz_review_count, age_days FROM f, s
WHERE (sv <= 0 OR abs(votes - mv) / sv < 3) AND (sb <= 0 OR abs(biz_review_count - mb) / sb < 3) AND (sa <= 0 OR abs(age_days - ma) / sa < 3)
