SELECT CAST(record_ts AT TIME ZONE 'UTC' AS DATE) AS day,
       count(DISTINCT CASE WHEN channel = 'reported' THEN device_key END) AS reporting_devices,
       count(DISTINCT CASE WHEN channel = 'desired' THEN device_key END) AS commanded_devices
FROM valid WHERE device_key IS NOT NULL GROUP BY ALL
