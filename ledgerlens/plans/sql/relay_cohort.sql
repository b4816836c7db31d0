WITH relay_users AS (
  SELECT receiver_id AS u FROM near_txs WHERE signer_id = 'relay.tempo.near' AND receiver_id NOT IN ('relay.tempo.near','relayer.pocketwallet.near','gasless.stride.near','meta.kiosk.near','relay.lumo.near')
  UNION
  SELECT signer_id FROM near_txs WHERE ends_with(signer_id, '.tempo.near') AND signer_id NOT IN ('relay.tempo.near','relayer.pocketwallet.near','gasless.stride.near','meta.kiosk.near','relay.lumo.near'))
SELECT DISTINCT u AS "user" FROM relay_users
