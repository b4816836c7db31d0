SELECT CAST(block_timestamp AS DATE) AS day, COUNT(DISTINCT tx_id) AS tx_count, COUNT(DISTINCT signer) AS user_count
FROM svm_instrs WHERE program_id = 'ORBtGtsR36hFPKhmfTQtwMpSak7DFQG8qF7YPwL7VmhC' AND succeeded GROUP BY 1
