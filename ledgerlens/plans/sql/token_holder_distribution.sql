WITH f AS (SELECT *, CAST(block_timestamp AS DATE) AS d FROM ft_transfers WHERE amount >= 0),
legs AS (
  SELECT contract_address AS c, to_address AS a, d, amount AS x FROM f WHERE from_address <> to_address
  UNION ALL
  SELECT contract_address, from_address, d, -amount FROM f WHERE from_address <> to_address),
days AS (
  SELECT contract_address AS c, unnest(generate_series(MIN(d), (SELECT CAST(MAX(block_timestamp) AS DATE) FROM ft_transfers), INTERVAL 1 DAY))::DATE AS day
  FROM f GROUP BY 1),
changes AS (SELECT c, a, d, SUM(x) AS x FROM legs WHERE a NOT IN ('system', '0000000000000000000000000000000000000000000000000000000000000000') GROUP BY 1, 2, 3),
balances AS (SELECT c, a, d, SUM(x) OVER (PARTITION BY c, a ORDER BY d) AS b, LEAD(d) OVER (PARTITION BY c, a ORDER BY d) AS until FROM changes),
held AS (
  SELECT days.c, days.day, b, a FROM days JOIN balances ON balances.c = days.c AND balances.d <= days.day AND (until IS NULL OR until > days.day)
  WHERE b > 0.000001),
ranked AS (
  SELECT c, day, b, ROW_NUMBER() OVER w AS r, SUM(b) OVER w AS upto, SUM(b) OVER (PARTITION BY c, day) AS total
  FROM held WINDOW w AS (PARTITION BY c, day ORDER BY b DESC, a ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
figures AS (
  SELECT c, day, COUNT(*) AS n_holders, MAX(total) AS held, SUM(b) FILTER (WHERE r <= 10) / MAX(total) AS top10_share,
         MIN(r) FILTER (WHERE upto >= total * (0.5 - 5e-10)) AS half_holders
  FROM ranked GROUP BY 1, 2)
SELECT days.day, days.c AS contract_address, COALESCE(n_holders, 0) AS n_holders, COALESCE(held, 0) AS held, top10_share, COALESCE(half_holders, 0) AS half_holders
FROM days LEFT JOIN figures ON figures.c = days.c AND figures.day = days.day
