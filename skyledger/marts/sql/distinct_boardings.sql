SELECT DISTINCT * FROM flight_boardings
