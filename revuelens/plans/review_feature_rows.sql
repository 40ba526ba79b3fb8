-- uses: text_length_stats, token_class_counts, readability_grade, sentiment_scores
SELECT s.review_id, s.split, s.has_votes, s.votes_td, s.stars AS review_stars, t.word_cnt, t.character_cnt, t.avg_word_len,
  c.num_cnt, c.uppercase_cnt, c.hashtag_cnt, r.grade_level, m.polarity, m.subjectivity
FROM review_splits s JOIN text_length_stats t ON s.review_id = t.review_id JOIN token_class_counts c ON s.review_id = c.review_id
  JOIN readability_grade r ON s.review_id = r.review_id JOIN sentiment_scores m ON s.review_id = m.review_id
