SELECT * FROM flights WHERE actual_arrival::DATE = DATE '2025-04-23'
