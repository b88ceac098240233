SELECT a.seq, a.device_key, a.record_ts, min(o.seq) IS NOT NULL AS complied, min(o.seq) AS off_seq
FROM alerts a
LEFT JOIN valid o ON o.channel = 'reported' AND o.device_key = a.device_key AND o.power = 'OFF'
    AND o.seq > a.seq AND epoch_us(o.record_ts) <= epoch_us(a.record_ts) + 600000000
WHERE a.device_key IS NOT NULL
GROUP BY a.seq, a.device_key, a.record_ts
