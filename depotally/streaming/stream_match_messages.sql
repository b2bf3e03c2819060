-- Ready-topic messages whose bytes are exactly 'message_crt_dep_dtls'.
SELECT "partition", "offset", "timestamp", 'message_crt_dep_dtls' AS message
FROM load_messages
WHERE topic = 'dl_table_ready' AND value = CAST('message_crt_dep_dtls' AS BLOB)
