SELECT CAST(block_timestamp AS DATE) AS day, CAST(SUM(deposit) AS DOUBLE) / 1e24 AS total FROM near_actions
WHERE action_name = 'FunctionCall' AND method_name = 'storage_deposit' AND succeeded GROUP BY 1
