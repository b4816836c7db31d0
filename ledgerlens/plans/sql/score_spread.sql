WITH hist AS (
  SELECT blockchain AS chain, score_date, total_score AS score, COUNT(*) AS count_with_score
  FROM wallet_scores GROUP BY 1, 2, 3),
c AS (
  SELECT *, SUM(count_with_score) OVER (PARTITION BY chain, score_date ORDER BY score
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
            SUM(count_with_score) OVER (PARTITION BY chain, score_date) AS total
  FROM hist)
SELECT chain, score_date,
  CAST(SUM(score * count_with_score) AS DOUBLE) / SUM(count_with_score) AS avg_score,
  MIN(score) FILTER (WHERE cum * 100 >= total * 50) AS median_score,
  MIN(score) FILTER (WHERE cum * 100 >= total * 90) AS percentile90_score,
  MIN(score) FILTER (WHERE cum * 100 >= total * 99) AS percentile99_score
FROM c GROUP BY 1, 2
