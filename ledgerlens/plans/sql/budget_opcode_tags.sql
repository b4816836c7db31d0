-- Compute budget instructions with their first character, base58-decoded hex and first byte.
-- Payloads are decoded as 128-bit integers, enough for the short budget payloads.
WITH budget AS (
    SELECT tx_id, index, inner_index, data,
           list_transform(string_split(data, ''),
               lambda ch: instr('123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz', ch) - 1) AS digits
    FROM svm_instrs
    WHERE program_id = 'ComputeBudget1111111111111111111111111111111'
),
decoded AS (
    SELECT tx_id, index, inner_index, data, digits,
           list_reduce(list_transform(digits, lambda x: x::HUGEINT), lambda acc, x: acc * 58 + x) AS val,
           length(data) - length(ltrim(data, '1')) AS zeros
    FROM budget
),
hexed AS (
    SELECT tx_id, index, inner_index, substr(data, 1, 1) AS first_char,
           CASE WHEN list_contains(digits, -1) THEN NULL
                ELSE '0x' || repeat('00', zeros) ||
                     CASE WHEN val = 0 THEN ''
                          ELSE lower(CASE WHEN length(hex(val)) % 2 = 1 THEN '0' || hex(val) ELSE hex(val) END)
                     END
           END AS data_hex
    FROM decoded
)
SELECT tx_id, index, inner_index, first_char, data_hex,
       CASE WHEN length(data_hex) >= 4 THEN substr(data_hex, 3, 2) END AS opcode
FROM hexed
