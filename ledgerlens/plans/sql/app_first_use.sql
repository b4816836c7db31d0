SELECT signer, MIN(block_timestamp) AS first_ts FROM svm_instrs
WHERE program_id = 'ORBtGtsR36hFPKhmfTQtwMpSak7DFQG8qF7YPwL7VmhC' AND succeeded AND signer IS NOT NULL GROUP BY 1
