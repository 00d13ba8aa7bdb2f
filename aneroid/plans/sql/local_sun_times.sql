SELECT id, (observed_at + to_seconds(timezone))::DATE AS local_date,
    if(sys_sunset > sys_sunrise, strftime(make_timestamp((sys_sunrise::BIGINT + timezone) * 1000000), '%H:%M'), NULL)
        AS sunrise_local,
    if(sys_sunset > sys_sunrise, strftime(make_timestamp((sys_sunset::BIGINT + timezone) * 1000000), '%H:%M'), NULL)
        AS sunset_local,
    if(sys_sunset > sys_sunrise, sys_sunset::BIGINT - sys_sunrise, NULL) AS daylight_seconds
FROM readings
WHERE timezone IS NOT NULL AND sys_sunrise IS NOT NULL AND sys_sunset IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id, local_date ORDER BY sec DESC) = 1
