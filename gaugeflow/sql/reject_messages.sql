SELECT seq, payload, reason FROM checked WHERE reason IS NOT NULL
