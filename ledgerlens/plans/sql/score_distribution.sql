WITH hist AS (
  SELECT blockchain AS chain, score_date, total_score AS score, COUNT(*) AS count_with_score
  FROM wallet_scores GROUP BY 1, 2, 3)
SELECT * FROM hist
