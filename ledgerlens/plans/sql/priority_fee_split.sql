-- Daily vote, base and priority fees over the seven full days before 2024-06-30.
WITH budget AS (
    SELECT tx_id, data,
           list_transform(string_split(data, ''),
               lambda ch: instr('123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz', ch) - 1) AS digits
    FROM svm_instrs
    WHERE program_id = 'ComputeBudget1111111111111111111111111111111'
      AND block_timestamp >= TIMESTAMP '2024-06-23' AND block_timestamp < TIMESTAMP '2024-06-30'
),
decoded AS (
    SELECT tx_id, digits,
           list_reduce(list_transform(digits, lambda x: x::HUGEINT), lambda acc, x: acc * 58 + x) AS val,
           length(data) - length(ltrim(data, '1')) AS zeros
    FROM budget
),
priority AS (
    -- first byte 03: no leading zero bytes and a value whose hex starts with 3 in an odd-length form
    SELECT DISTINCT tx_id FROM decoded
    WHERE NOT list_contains(digits, -1) AND zeros = 0 AND val > 0
      AND substr(CASE WHEN length(hex(val)) % 2 = 1 THEN '0' || hex(val) ELSE hex(val) END, 1, 2) = '03'
),
txs AS (
    SELECT t.tx_id, CAST(t.block_timestamp AS DATE) AS day, t.fee,
           len(list_filter(t.instructions, lambda i: i.program_id = 'Vote1111111111111111111111111111111111111111')) > 0 AS vote,
           p.tx_id IS NOT NULL AS is_priority
    FROM svm_txs t LEFT JOIN priority p ON t.tx_id = p.tx_id
    WHERE t.block_timestamp >= TIMESTAMP '2024-06-23' AND t.block_timestamp < TIMESTAMP '2024-06-30'
),
daily AS (
    SELECT day,
           CAST(sum(fee) AS DOUBLE) / 1e9 AS tx_fees,
           count(DISTINCT tx_id) FILTER (WHERE vote) * 5e-8 AS vote_fees,
           coalesce(CAST(sum(fee) FILTER (WHERE NOT is_priority) AS DOUBLE), 0) / 1e9 AS base_fees,
           coalesce(CAST(sum(fee) FILTER (WHERE is_priority) AS DOUBLE), 0) / 1e9 AS priority_fees
    FROM txs GROUP BY day
)
SELECT day, tx_fees, vote_fees, base_fees, priority_fees,
       tx_fees - vote_fees AS non_vote_fees,
       CASE WHEN tx_fees = 0 THEN NULL ELSE 100 * priority_fees / tx_fees END AS priority_fee_pct
FROM daily
