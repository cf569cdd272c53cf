SELECT * FROM passenger_segments
