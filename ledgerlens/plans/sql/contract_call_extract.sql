SELECT action_id, tx_hash, block_timestamp, predecessor_id, receiver_id, method_name, args, deposit
FROM near_actions
WHERE action_name = 'FunctionCall' AND succeeded
  AND block_timestamp BETWEEN TIMESTAMP '2024-03-01' AND TIMESTAMP '2024-06-29 23:59:59.999999'
  AND (predecessor_id IN ('ab12cd34ef56ab12cd34ef56ab12cd34ef56ab12.factory.arcbridge.near','9f8e7d6c5b4a9f8e7d6c5b4a9f8e7d6c5b4a9f8e.factory.arcbridge.near') OR receiver_id IN ('ab12cd34ef56ab12cd34ef56ab12cd34ef56ab12.factory.arcbridge.near','9f8e7d6c5b4a9f8e7d6c5b4a9f8e7d6c5b4a9f8e.factory.arcbridge.near'))
