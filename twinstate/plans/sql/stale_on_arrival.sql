SELECT seq, device_key, "timestamp", record_ts, age_days, dangerous FROM (
    SELECT *, trunc((epoch_us(record_ts) - epoch_us(TRY_CAST("timestamp" AS TIMESTAMPTZ))) / 86400000000)::BIGINT AS age_days
    FROM valid WHERE channel = 'reported' AND "type" = 'REPORTED' AND device_key IS NOT NULL
      AND regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?Z')
      AND TRY_CAST("timestamp" AS TIMESTAMPTZ) IS NOT NULL
) WHERE age_days >= 7
