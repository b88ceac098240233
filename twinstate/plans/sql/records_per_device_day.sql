SELECT device_key, channel, CAST(record_ts AT TIME ZONE 'UTC' AS DATE) AS day,
       count(*) AS records, count(reason) AS invalid
FROM checked GROUP BY ALL
