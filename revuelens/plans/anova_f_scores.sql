-- uses: train_feature_values
WITH v AS (SELECT * FROM train_feature_values WHERE has_votes IS NOT NULL),
c AS (SELECT feature, has_votes, count(*) AS nc, avg(value) AS mc, var_pop(value) AS vc FROM v GROUP BY feature, has_votes),
a AS (SELECT feature, count(*) AS n, avg(value) AS m FROM v GROUP BY feature),
s AS (
  SELECT a.feature, a.n, count(*) AS k, sum(c.nc * (c.mc - a.m) * (c.mc - a.m)) AS ssb, sum(c.nc * c.vc) AS ssw
  FROM c JOIN a ON c.feature = a.feature GROUP BY a.feature, a.n
)
SELECT feature, n, CASE WHEN k >= 2 AND n > k AND ssw > 0 THEN (ssb / (k - 1)) / (ssw / (n - k)) END AS f_score FROM s
