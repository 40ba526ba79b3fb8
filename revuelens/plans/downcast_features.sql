-- uses: text_length_stats
SELECT s.review_id, CASE WHEN s.stars IS NULL OR isnan(s.stars) THEN NULL ELSE TRY_CAST(least(greatest(s.stars, -32768), 32767) AS SMALLINT) END AS review_stars,
  CAST(least(greatest(t.word_cnt, -32768), 32767) AS SMALLINT) AS word_cnt,
  CAST(least(greatest(t.character_cnt, -32768), 32767) AS SMALLINT) AS character_cnt,
  CAST(t.avg_word_len AS FLOAT) AS avg_word_len, CAST(s.votes AS FLOAT) AS votes, CAST(s.votes_td AS FLOAT) AS votes_td,
  CAST(s.votes_tdbd AS FLOAT) AS votes_tdbd, s.vote_level, s.vote_level_td
FROM review_splits s JOIN text_length_stats t ON s.review_id = t.review_id
