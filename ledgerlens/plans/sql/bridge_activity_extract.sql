SELECT tx_hash, block_timestamp, platform, token_address, symbol, direction,
       COALESCE(source_chain, 'mint') AS source_chain, COALESCE(destination_chain, 'burn') AS destination_chain,
       amount, amount_usd
FROM bridge_moves WHERE succeeded AND token_address IN ('ab12cd34ef56ab12cd34ef56ab12cd34ef56ab12.factory.arcbridge.near','9f8e7d6c5b4a9f8e7d6c5b4a9f8e7d6c5b4a9f8e.factory.arcbridge.near')
