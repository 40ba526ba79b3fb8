SELECT 'exact_rows' AS "check", (SELECT count(*) FROM reviews) - (SELECT count(*) FROM (SELECT DISTINCT * FROM reviews)) AS n_repeats
UNION ALL
SELECT 'review_id', (SELECT count(*) FROM reviews) - (SELECT count(DISTINCT review_id) FROM reviews)
