SELECT * EXCLUDE (amount, utc_day) FROM sales
