-- uses: review_feature_rows
SELECT * FROM (
  UNPIVOT (
    SELECT review_id, has_votes, votes_td, review_stars::DOUBLE AS review_stars, word_cnt::DOUBLE AS word_cnt,
      character_cnt::DOUBLE AS character_cnt, avg_word_len::DOUBLE AS avg_word_len, num_cnt::DOUBLE AS num_cnt,
      uppercase_cnt::DOUBLE AS uppercase_cnt, hashtag_cnt::DOUBLE AS hashtag_cnt, grade_level::DOUBLE AS grade_level,
      polarity::DOUBLE AS polarity, subjectivity::DOUBLE AS subjectivity
    FROM review_feature_rows WHERE split = 'train')
  ON review_stars, word_cnt, character_cnt, avg_word_len, num_cnt, uppercase_cnt, hashtag_cnt, grade_level, polarity, subjectivity
  INTO NAME feature VALUE value
) WHERE NOT isnan(value)
