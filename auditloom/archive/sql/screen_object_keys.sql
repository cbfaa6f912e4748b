SELECT object_key, string_split(object_key, '/')[-1] AS file_name,
       length(object_key) <= 1024 AND regexp_full_match(object_key, '[^/\x00-\x1f][^\x00-\x1f]*')
           AND NOT contains(object_key, '..') AS key_valid,
       regexp_full_match(file_name, '[A-Za-z0-9_-][A-Za-z0-9._-]{0,254}')
           AND NOT contains(file_name, '..') AS name_valid
FROM store_listing
