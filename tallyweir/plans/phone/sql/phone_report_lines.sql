SELECT app_name, hour_start, app_name || ': ' || sessions AS message FROM ${phone_usage_hourly}
