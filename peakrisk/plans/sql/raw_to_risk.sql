-- uses: load_silver as load_current, weather_silver as weather_current, critical_days
SELECT * FROM critical_days
