SELECT tx_id, block_timestamp, CAST(fee AS DOUBLE) / 1e9 AS fee, instructions[1].data AS first_data
FROM svm_txs WHERE fee > 100000 AND instructions[1].program_id = 'ComputeBudget1111111111111111111111111111111'
