-- California's temperature and precipitation through the year.
SELECT state, month, mean_temp, mean_precipitation
FROM weather_stats WHERE state = 'CA' ORDER BY month
