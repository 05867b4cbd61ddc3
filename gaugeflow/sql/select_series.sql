SELECT ts, family, qualifier, raw FROM store
WHERE (family = 'data' AND qualifier = 'tank-main-level')
   OR (family = 'tele' AND qualifier = 'gw-main-rssi')
