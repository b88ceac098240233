-- Uses the current twins as "twins"; the sweep instant is the last record time of the twin inputs.
SELECT device_key, desired_timestamp, desired_wind_speed_mph, desired_power, desired_type,
       reported_timestamp, reported_wind_speed_mph, reported_power, reported_type, age_days, bad_time
FROM (
    SELECT *, CASE WHEN has_report THEN trunc((epoch_us((SELECT max(record_ts) FROM inputs)) - p) / 86400000000)::BIGINT END AS age_days,
           has_report AND p IS NULL AS bad_time
    FROM (
        SELECT *, coalesce(reported_timestamp, reported_wind_speed_mph::VARCHAR, reported_power, reported_type) IS NOT NULL AS has_report,
               CASE WHEN regexp_full_match(reported_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?Z')
                    THEN epoch_us(TRY_CAST(reported_timestamp AS TIMESTAMPTZ)) END AS p
        FROM twins
    )
) WHERE NOT has_report OR bad_time OR age_days < 7
