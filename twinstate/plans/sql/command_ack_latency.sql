SELECT c.seq, c.device_key, c.power, min(r.seq) AS ack_seq,
       (epoch_us(arg_min(r.record_ts, r.seq)) - epoch_us(c.record_ts)) / 1e6 AS latency_seconds
FROM valid c
LEFT JOIN valid r ON r.channel = 'reported' AND r.device_key = c.device_key AND r.power = c.power
    AND r.seq > c.seq
WHERE c.channel = 'desired' AND c."type" = 'DESIRED' AND c.device_key IS NOT NULL AND c.power IS NOT NULL
GROUP BY c.seq, c.device_key, c.power, c.record_ts
