SELECT channel, seq, device_key, record_ts, payload, reason FROM checked WHERE reason IS NOT NULL
