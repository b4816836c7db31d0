SELECT CAST(block_timestamp AS DATE) AS day, COUNT(DISTINCT signers[1]) AS n_accounts
FROM svm_txs GROUP BY 1
