SELECT CAST(date_trunc('month', block_timestamp) AS DATE) AS month, predecessor_id,
       COUNT(DISTINCT action_id) AS num_deploys,
       COUNT(DISTINCT signer_id) AS num_unique_signers,
       COUNT(DISTINCT receiver_id) AS num_unique_receivers
FROM near_actions WHERE action_name = 'DeployContract' AND succeeded GROUP BY 1, 2
