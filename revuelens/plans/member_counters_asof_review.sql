WITH m AS (
  SELECT user_id, member_since, review_count, fans,
    CASE WHEN friends IS NULL OR friends = '' OR friends = 'None' THEN 0 ELSE len(string_split(friends, ',')) END AS friend_count,
    compliment_hot + compliment_more + compliment_profile + compliment_cute + compliment_list + compliment_note
      + compliment_plain + compliment_cool + compliment_funny + compliment_writer + compliment_photos AS compliments,
    useful + funny + cool AS ufc_count
  FROM members
), j AS (
  SELECT k.review_id, k.user_id, k.date, m.*,
    greatest(floor(date_diff('microsecond', m.member_since - INTERVAL 24 HOURS, TIMESTAMP '2020-03-25 19:13:01') / 86400000000.0), 1) AS total_days,
    greatest(floor(date_diff('microsecond', m.member_since - INTERVAL 24 HOURS, k.date) / 86400000000.0), 1) AS elapsed
  FROM kept_reviews k JOIN m ON k.user_id = m.user_id
)
SELECT review_id, user_id,
  CASE WHEN review_count IS NULL OR date IS NULL OR member_since IS NULL THEN 0.0 ELSE review_count::DOUBLE / total_days * elapsed END AS user_review_count_td,
  CASE WHEN fans IS NULL OR date IS NULL OR member_since IS NULL THEN 0.0 ELSE fans::DOUBLE / total_days * elapsed END AS user_fan_count_td,
  CASE WHEN friend_count IS NULL OR date IS NULL OR member_since IS NULL THEN 0.0 ELSE friend_count::DOUBLE / total_days * elapsed END AS user_friend_count_td,
  CASE WHEN compliments IS NULL OR date IS NULL OR member_since IS NULL THEN 0.0 ELSE compliments::DOUBLE / total_days * elapsed END AS user_compliment_count_td,
  CASE WHEN ufc_count IS NULL OR date IS NULL OR member_since IS NULL THEN 0.0 ELSE ufc_count::DOUBLE / total_days * elapsed END AS user_ufc_count_td
FROM j
