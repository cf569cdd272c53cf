SELECT * FROM mart_fill_missing WHERE flight_date IS NOT NULL
