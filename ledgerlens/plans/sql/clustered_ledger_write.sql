SELECT tx_hash, block_timestamp, from_address, to_address, contract_address, amount, CAST(block_timestamp AS DATE) AS day
FROM ft_transfers
