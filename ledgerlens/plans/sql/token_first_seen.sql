SELECT contract_address, MIN(block_timestamp) AS first_ts FROM ft_transfers
WHERE transfer_type = 'nep141' GROUP BY 1
