SELECT 'daily_tx_stats' AS table_name, MAX(CAST(block_timestamp AS DATE)) AS latest FROM svm_txs
UNION ALL SELECT 'daily_tx_fees', MAX(CAST(block_timestamp AS DATE)) FROM near_txs
UNION ALL SELECT 'nft_platform_daily', MAX(CAST(block_timestamp AS DATE)) FROM nft_trades WHERE royalties IS NOT NULL
