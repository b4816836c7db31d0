WITH RECURSIVE edges AS (
  SELECT DISTINCT from_address AS a, to_address AS b, block_timestamp AS t FROM ft_transfers
  WHERE transfer_type = 'native' AND amount > 0),
funders AS (SELECT unnest(['fund-01.stride.near','fund-02.stride.near','fund-03.stride.near','fund-04.stride.near','fund-05.stride.near','fund-06.stride.near','fund-07.stride.near','fund-08.stride.near','fund-09.stride.near','fund-10.stride.near','fund-11.stride.near']) AS a),
chains AS (
  SELECT b AS account, t, 1 AS hops FROM edges WHERE a IN (SELECT a FROM funders)
  UNION
  SELECT edges.b, edges.t, chains.hops + 1 FROM chains JOIN edges ON edges.a = chains.account AND edges.t > chains.t)
SELECT account, MIN(t) AS reached_at, CAST(MIN(hops) AS INTEGER) AS hops FROM chains
WHERE account NOT IN (SELECT a FROM funders) GROUP BY 1
