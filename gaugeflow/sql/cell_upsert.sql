SELECT ts, family, qualifier, raw FROM upserted
