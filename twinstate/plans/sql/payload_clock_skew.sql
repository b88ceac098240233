SELECT device_key, count(*) AS records, min(lag_ms) AS min_lag_ms, avg(lag_ms) AS avg_lag_ms,
       max(lag_ms) AS max_lag_ms
FROM (
    SELECT device_key, (epoch_us(record_ts) - epoch_us(TRY_CAST("timestamp" AS TIMESTAMPTZ))) / 1000.0 AS lag_ms
    FROM valid WHERE device_key IS NOT NULL
      AND regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?Z')
      AND TRY_CAST("timestamp" AS TIMESTAMPTZ) IS NOT NULL
) GROUP BY device_key
