WITH relay_users AS (
  SELECT receiver_id AS u FROM near_txs WHERE signer_id = 'relay.tempo.near' AND receiver_id NOT IN ('relay.tempo.near','relayer.pocketwallet.near','gasless.stride.near','meta.kiosk.near','relay.lumo.near')
  UNION
  SELECT signer_id FROM near_txs WHERE ends_with(signer_id, '.tempo.near') AND signer_id NOT IN ('relay.tempo.near','relayer.pocketwallet.near','gasless.stride.near','meta.kiosk.near','relay.lumo.near')),
t AS (
  SELECT signer_id, receiver_id FROM near_txs
  WHERE block_timestamp >= TIMESTAMP '2024-04-01' AND block_timestamp < TIMESTAMP '2024-06-30'
    AND (ends_with(signer_id, '.tempo.near') OR signer_id = 'relay.tempo.near'
         OR signer_id IN (SELECT u FROM relay_users)))
SELECT DISTINCT CASE WHEN signer_id IN ('relay.tempo.near','relayer.pocketwallet.near','gasless.stride.near','meta.kiosk.near','relay.lumo.near') THEN receiver_id ELSE signer_id END AS "user" FROM t
