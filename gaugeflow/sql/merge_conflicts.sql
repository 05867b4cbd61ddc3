SELECT s.ts, s.family, s.qualifier, s.raw AS snapshot_raw, u.raw AS message_raw
FROM snapshot_resolved s JOIN upserted u
  ON s.ts = u.ts AND s.family = u.family AND s.qualifier = u.qualifier
WHERE s.raw <> u.raw
