SELECT signers[1] AS signer, MIN(block_timestamp) AS first_ts FROM svm_txs
WHERE succeeded AND signers[1] IS NOT NULL GROUP BY 1
