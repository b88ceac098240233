-- Silence of 6 hours before the last valid report time of the fleet.
WITH reports AS (
    SELECT * FROM valid WHERE channel = 'reported' AND device_key IS NOT NULL
), fleet_end AS (SELECT max(record_ts) AS as_of FROM reports),
last AS (
    SELECT device_key, arg_max(seq, record_ts::VARCHAR || lpad(seq::VARCHAR, 20, '0')) AS last_seq, max(record_ts) AS last_record_ts
    FROM reports GROUP BY device_key
)
SELECT device_key, last_seq, last_record_ts,
       floor((epoch_us(as_of) - epoch_us(last_record_ts)) / 1000000)::BIGINT AS silent_seconds
FROM last, fleet_end WHERE epoch_us(as_of) - epoch_us(last_record_ts) > 21600000000
