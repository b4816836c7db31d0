SELECT action_id, method_name, TRY_CAST((CASE WHEN json_valid(args) AND json_type(args) = 'OBJECT' THEN json_extract_string(args, '$.amount') END) AS DECIMAL(38,0)) AS amount,
       (CASE WHEN json_valid(args) AND json_type(args) = 'OBJECT' THEN json_extract_string(args, '$.account_id') END) AS account_id,
       (CASE WHEN json_valid(args) AND json_type(args) = 'OBJECT' THEN json_extract_string(args, '$.receiver_id') END) AS receiver_id
FROM near_actions WHERE action_name = 'FunctionCall'
