SELECT seq, app_name, start_time, duration_seconds FROM ${sessions}
