SELECT device_key, count(*) AS records, count(reason) AS rejected,
       count(reason)::DOUBLE / count(*) AS reject_share
FROM checked WHERE device_key IS NOT NULL GROUP BY device_key
