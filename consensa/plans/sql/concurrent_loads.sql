-- uses: apc_load, nested_record_load
FROM apc_load WHERE NOT is_new
UNION ALL (FROM apc_load WHERE is_new UNION FROM nested_record_load WHERE is_new)
