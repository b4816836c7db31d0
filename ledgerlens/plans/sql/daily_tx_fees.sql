SELECT CAST(block_timestamp AS DATE) AS day, CAST(SUM(fee) AS DOUBLE) / 1e24 AS total FROM near_txs GROUP BY 1
