"""Jobs: functions of (spark, base_dir) returning a DataFrame."""
