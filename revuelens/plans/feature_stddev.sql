-- uses: train_feature_values
SELECT feature, count(*) AS n, CASE WHEN count(*) >= 2 THEN stddev_samp(value) END AS stddev FROM train_feature_values GROUP BY feature
