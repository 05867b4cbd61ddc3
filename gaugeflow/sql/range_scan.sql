SELECT ts, family, qualifier, raw FROM store WHERE ts >= 1748736000 AND ts < 1749340800
