SELECT row_key, family, qualifier, value, version, reason
FROM snapshot_checked WHERE reason IS NOT NULL
