SELECT CAST(date_trunc('month', block_timestamp) AS DATE) AS month, CAST(COUNT(DISTINCT signer_id) AS BIGINT) AS n_accounts,
       TIMESTAMP '2024-07-01 00:00:00' AS loaded_at
FROM near_txs GROUP BY 1
