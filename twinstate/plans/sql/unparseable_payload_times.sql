SELECT channel, seq, device_key, "type", "timestamp" FROM valid
WHERE NOT coalesce(regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?Z')
                   AND TRY_CAST("timestamp" AS TIMESTAMPTZ) IS NOT NULL, FALSE)
