SELECT channel, device_key, seq, previous_seq, gap_us FROM (
    SELECT channel, device_key, seq, payload, record_ts,
           lag(seq) OVER w AS previous_seq, lag(payload) OVER w AS previous_payload,
           epoch_us(record_ts) - epoch_us(lag(record_ts) OVER w) AS gap_us
    FROM records WHERE device_key IS NOT NULL AND payload IS NOT NULL
    WINDOW w AS (PARTITION BY channel, device_key ORDER BY seq)
) WHERE previous_payload IS NOT NULL AND payload = previous_payload
