SELECT tx_hash, block_timestamp, block_id, signer_id AS signer, receiver_id AS "user" FROM near_txs
WHERE signer_id IN ('relay.tempo.near','relayer.pocketwallet.near','gasless.stride.near','meta.kiosk.near','relay.lumo.near') AND receiver_id NOT IN ('relay.tempo.near','relayer.pocketwallet.near','gasless.stride.near','meta.kiosk.near','relay.lumo.near')
