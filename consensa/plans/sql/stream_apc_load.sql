-- uses: apc_load
SELECT * EXCLUDE (is_new) FROM apc_load
