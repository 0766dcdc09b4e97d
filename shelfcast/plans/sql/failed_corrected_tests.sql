-- How many of the corrected tests fail. Given the sources' required columns, only one can.
SELECT least(count(*), 1) FROM weather_stats WHERE NOT regexp_full_match(month, '0[1-9]|1[0-2]')
