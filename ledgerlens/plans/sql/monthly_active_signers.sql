SELECT CAST(date_trunc('month', block_timestamp) AS DATE) AS month, COUNT(DISTINCT signer_id) AS n_accounts
FROM near_txs GROUP BY 1
