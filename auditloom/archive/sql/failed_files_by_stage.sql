SELECT object_key, 'download' AS failed_stage, size_bytes FROM key_stages WHERE NOT downloaded
UNION ALL SELECT object_key, 'decompression', size_bytes FROM key_stages WHERE downloaded AND NOT decompressed
UNION ALL SELECT object_key, 'validation', size_bytes FROM key_stages WHERE decompressed AND NOT validated
