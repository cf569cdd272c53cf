SELECT flight_id, count(*) AS psngr_num FROM ticket_flights GROUP BY ALL
