-- uses: review_feature_rows
WITH st AS (
  SELECT avg(review_stars) AS m1, coalesce(nullif(stddev_pop(review_stars), 0), 1) AS s1,
    avg(word_cnt) AS m2, coalesce(nullif(stddev_pop(word_cnt), 0), 1) AS s2,
    avg(character_cnt) AS m3, coalesce(nullif(stddev_pop(character_cnt), 0), 1) AS s3,
    avg(avg_word_len) AS m4, coalesce(nullif(stddev_pop(avg_word_len), 0), 1) AS s4
  FROM review_feature_rows WHERE split = 'train'
)
SELECT review_id, split, (review_stars - m1) / s1 AS review_stars_z, (word_cnt - m2) / s2 AS word_cnt_z,
  (character_cnt - m3) / s3 AS character_cnt_z, (avg_word_len - m4) / s4 AS avg_word_len_z
FROM review_feature_rows, st
