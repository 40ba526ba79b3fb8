SELECT useful + funny + cool > 0 AS has_votes, count(*) AS n_reviews, count(*) / sum(count(*)) OVER () AS share
FROM kept_reviews GROUP BY 1
