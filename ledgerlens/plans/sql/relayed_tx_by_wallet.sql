SELECT CAST(block_timestamp AS DATE) AS day,
       CASE WHEN ends_with(lower(receiver_id), '.tg') THEN 'TG'
            WHEN ends_with(lower(receiver_id), '.kaiching') THEN 'Kaiching'
            WHEN starts_with(lower(receiver_id), 'stride') OR ends_with(lower(receiver_id), '.stride.near') THEN 'Stride'
            ELSE signer_id END AS wallet,
       COUNT(*) AS n_tx
FROM near_txs WHERE signer_id IN ('relay.tempo.near','relayer.pocketwallet.near','gasless.stride.near','meta.kiosk.near','relay.lumo.near') GROUP BY 1, 2
