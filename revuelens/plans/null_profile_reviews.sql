SELECT column_name, n_null, total - n_null AS n_non_null FROM (
  SELECT count(*) AS total,
    count(*) FILTER (WHERE review_id IS NULL) AS review_id, count(*) FILTER (WHERE user_id IS NULL) AS user_id,
    count(*) FILTER (WHERE business_id IS NULL) AS business_id,
    count(*) FILTER (WHERE stars IS NULL OR isnan(stars)) AS stars,
    count(*) FILTER (WHERE useful IS NULL) AS useful, count(*) FILTER (WHERE funny IS NULL) AS funny,
    count(*) FILTER (WHERE cool IS NULL) AS cool, count(*) FILTER (WHERE text IS NULL) AS text,
    count(*) FILTER (WHERE date IS NULL) AS date
  FROM reviews
) UNPIVOT (n_null FOR column_name IN (review_id, user_id, business_id, stars, useful, funny, cool, text, date))
