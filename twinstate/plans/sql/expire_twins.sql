-- One sweep of the decoded store at 2025-03-01T00:00:00Z with a 7-day lifetime.
-- Uses the decoded store as "stored".
SELECT device_key, desired_timestamp, desired_wind_speed_mph, desired_power, desired_type,
       reported_timestamp, reported_wind_speed_mph, reported_power, reported_type, age_days, bad_time
FROM (
    SELECT *, CASE WHEN reported_present THEN trunc((epoch_us(TIMESTAMPTZ '2025-03-01 00:00:00+00') - p) / 86400000000)::BIGINT END AS age_days,
           reported_present AND p IS NULL AS bad_time
    FROM (
        SELECT *, CASE WHEN regexp_full_match(reported_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?Z')
                       THEN epoch_us(TRY_CAST(reported_timestamp AS TIMESTAMPTZ)) END AS p
        FROM stored
    )
) WHERE NOT reported_present OR bad_time OR age_days < 7
