SELECT ts, family, qualifier, raw FROM typed_store WHERE NOT is_num
