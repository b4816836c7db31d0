WITH f AS (SELECT contract_address, MIN(block_timestamp) AS first_ts FROM ft_transfers
WHERE transfer_type = 'nep141' GROUP BY 1)
SELECT CAST(date_trunc('month', first_ts) AS DATE) AS month, COUNT(*) AS n FROM f GROUP BY 1
