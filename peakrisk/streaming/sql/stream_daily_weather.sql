-- uses: daily_weather
SELECT * FROM daily_weather
