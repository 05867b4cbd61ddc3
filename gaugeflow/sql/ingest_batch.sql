SELECT seq, pos, ts, family, qualifier, raw, day FROM parsed
