SELECT CAST(record_ts AT TIME ZONE 'UTC' AS DATE) AS day, channel, reason, count(*) AS rejects
FROM checked WHERE reason IS NOT NULL GROUP BY ALL
