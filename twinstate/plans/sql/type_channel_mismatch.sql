SELECT channel, seq, device_key, "type", CASE WHEN dangerous THEN 'alert' ELSE 'twin' END AS routed
FROM valid WHERE (channel = 'desired' AND "type" = 'REPORTED') OR (channel = 'reported' AND "type" = 'DESIRED')
