-- Top 500 programs by fee share since 2024-06-28: each transaction's fee and compute split
-- evenly over its instruction list; priority means exactly one outer opcode-03 budget instruction.
WITH budget AS (
    SELECT tx_id, data,
           list_transform(string_split(data, ''),
               lambda ch: instr('123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz', ch) - 1) AS digits
    FROM svm_instrs
    WHERE program_id = 'ComputeBudget1111111111111111111111111111111' AND inner_index IS NULL
      AND block_timestamp >= TIMESTAMP '2024-06-28'
),
decoded AS (
    SELECT tx_id, digits,
           list_reduce(list_transform(digits, lambda x: x::HUGEINT), lambda acc, x: acc * 58 + x) AS val,
           length(data) - length(ltrim(data, '1')) AS zeros
    FROM budget
),
priority_count AS (
    SELECT tx_id, count(*) AS n_priority FROM decoded
    WHERE NOT list_contains(digits, -1) AND zeros = 0 AND val > 0
      AND substr(CASE WHEN length(hex(val)) % 2 = 1 THEN '0' || hex(val) ELSE hex(val) END, 1, 2) = '03'
    GROUP BY tx_id
),
bridge_callers AS (
    SELECT DISTINCT outer_program_id FROM svm_instrs
    WHERE inner_index IS NOT NULL
      AND lower(program_id) IN (SELECT lower(address) FROM addr_labels WHERE address_name = 'canonical bridge')
),
shares AS (
    SELECT t.tx_id,
           CAST(t.fee AS DOUBLE) / 1e9 / len(t.instructions) AS fee_share,
           t.units_consumed / len(t.instructions) AS unit_share,
           coalesce(p.n_priority, 0) = 1 AS is_priority,
           unnest(t.instructions).program_id AS program_id
    FROM svm_txs t LEFT JOIN priority_count p ON t.tx_id = p.tx_id
    WHERE t.block_timestamp >= TIMESTAMP '2024-06-28' AND len(t.instructions) > 0
),
named AS (
    SELECT s.tx_id, s.fee_share, s.unit_share, s.is_priority,
           CASE WHEN c.outer_program_id IS NOT NULL THEN 'bridge-callers' ELSE s.program_id END AS program
    FROM shares s LEFT JOIN bridge_callers c ON s.program_id = c.outer_program_id
    WHERE s.program_id NOT IN (
        'ComputeBudget1111111111111111111111111111111', 'Vote1111111111111111111111111111111111111111',
        'SysProg111111111111111111111111111111111111', 'TokenProg1111111111111111111111111111111111',
        'AssocTokenAcct111111111111111111111111111111', 'MemoProg11111111111111111111111111111111111')
)
SELECT program,
       coalesce(sum(fee_share) FILTER (WHERE NOT is_priority), 0) AS base_fees,
       coalesce(sum(fee_share) FILTER (WHERE is_priority), 0) AS priority_fees,
       CAST(round(sum(unit_share)) AS BIGINT) AS units_consumed,
       count(DISTINCT tx_id) AS total_txs,
       count(DISTINCT tx_id) FILTER (WHERE NOT is_priority) AS base_txs,
       count(DISTINCT tx_id) FILTER (WHERE is_priority) AS priority_txs
FROM named
GROUP BY program
ORDER BY base_fees + priority_fees DESC, program
LIMIT 500
