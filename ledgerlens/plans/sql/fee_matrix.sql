WITH t AS (
  SELECT CAST(block_timestamp AS DATE) AS day, fee,
         COALESCE(instructions[1].program_id = 'ComputeBudget1111111111111111111111111111111', FALSE) AS b,
         COALESCE(starts_with(instructions[1].data, '3'), FALSE) AS th,
         len(list_filter(instructions, lambda x: x.program_id = 'Vote1111111111111111111111111111111111111111')) > 0 AS v
  FROM svm_txs)
SELECT day,
  CAST(COALESCE(SUM(fee) FILTER (WHERE b AND th), 0) AS DOUBLE) / 1e9 AS budget_three_fees,
  CAST(COALESCE(SUM(fee) FILTER (WHERE b AND NOT th), 0) AS DOUBLE) / 1e9 AS budget_other_fees,
  CAST(COALESCE(SUM(fee) FILTER (WHERE NOT b AND th), 0) AS DOUBLE) / 1e9 AS other_three_fees,
  CAST(COALESCE(SUM(fee) FILTER (WHERE NOT b AND NOT th), 0) AS DOUBLE) / 1e9 AS other_other_fees,
  COUNT(*) FILTER (WHERE v) * 5e-8 AS vote_fees
FROM t GROUP BY 1
