WITH items AS (
  SELECT user_id, friends, compliment_hot, compliment_more, compliment_profile, compliment_cute, compliment_list,
    compliment_note, compliment_plain, compliment_cool, compliment_funny, compliment_writer, compliment_photos,
    useful, funny, cool, elite,
    string_split(regexp_replace(regexp_replace(elite, '(^|,)20,20(,|$)', '\12020\2', 'g'),
                                '(^|,)20,20(,|$)', '\12020\2', 'g'), ',') AS raw_years
  FROM members
), parsed AS (
  SELECT *,
    CASE WHEN elite IS NULL OR elite = '' OR elite = 'None' THEN []::INTEGER[]
         WHEN list_bool_and(list_transform(raw_years, lambda x: regexp_full_match(x, '[0-9]+')))
           THEN list_transform(raw_years, lambda x: TRY_CAST(x AS INTEGER))
         ELSE []::INTEGER[] END AS elite_years
  FROM items
)
SELECT user_id, elite_years, CAST(len(elite_years) AS INTEGER) AS elite_count,
  CAST(coalesce(list_min(elite_years), 0) AS INTEGER) AS elite_min,
  CAST(coalesce(list_max(elite_years), 0) AS INTEGER) AS elite_max,
  CAST(CASE WHEN friends IS NULL OR friends = '' OR friends = 'None' THEN 0 ELSE len(string_split(friends, ',')) END AS INTEGER) AS friend_count,
  compliment_hot + compliment_more + compliment_profile + compliment_cute + compliment_list + compliment_note
    + compliment_plain + compliment_cool + compliment_funny + compliment_writer + compliment_photos AS compliments,
  useful + funny + cool AS ufc_count
FROM parsed
