-- uses: anova_f_scores
WITH v AS (SELECT * FROM anova_f_scores WHERE f_score IS NOT NULL)
SELECT 'best' AS list, CAST(place AS INTEGER) AS place, feature, f_score FROM (
  SELECT *, row_number() OVER (ORDER BY f_score DESC, feature) AS place FROM v) WHERE place <= 10
UNION ALL
SELECT 'worst', CAST(place AS INTEGER), feature, f_score FROM (
  SELECT *, row_number() OVER (ORDER BY f_score ASC, feature) AS place FROM v) WHERE place <= 10
