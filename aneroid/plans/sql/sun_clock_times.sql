SELECT id, dt,
    strftime(make_timestamp(sys_sunrise::BIGINT * 1000000), '%H:%M') AS sunrise,
    strftime(make_timestamp(sys_sunset::BIGINT * 1000000), '%H:%M') AS sunset
FROM observations
