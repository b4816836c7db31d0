SELECT tx_hash, block_id, block_timestamp, from_address, to_address, contract_address, symbol, transfer_type, amount, amount_usd
FROM ft_transfers
WHERE tx_hash IS NOT NULL AND block_timestamp IS NOT NULL AND from_address IS NOT NULL AND to_address IS NOT NULL
  AND contract_address IS NOT NULL AND transfer_type IN ('native', 'nep141') AND amount >= 0
