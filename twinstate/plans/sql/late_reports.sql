SELECT seq, device_key, "timestamp", replaced_timestamp, prev_p - p AS behind_us FROM (
    SELECT seq, device_key, "timestamp",
           lag("timestamp") OVER w AS replaced_timestamp,
           CASE WHEN regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?Z')
                THEN epoch_us(TRY_CAST("timestamp" AS TIMESTAMPTZ)) END AS p,
           lag(CASE WHEN regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?Z')
                THEN epoch_us(TRY_CAST("timestamp" AS TIMESTAMPTZ)) END) OVER w AS prev_p
    FROM inputs WHERE "type" = 'REPORTED'
    WINDOW w AS (PARTITION BY device_key ORDER BY seq)
) WHERE p IS NOT NULL AND prev_p IS NOT NULL AND p < prev_p
