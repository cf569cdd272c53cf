SELECT topic, seq, source_table, operation,
       fields['actual_arrival']::TIMESTAMPTZ AS actual_arrival,
       fields['actual_departure']::TIMESTAMPTZ AS actual_departure,
       fields['aircraft_code'] AS aircraft_code,
       fields['airport_code'] AS airport_code,
       fields['airport_name'] AS airport_name,
       fields['amount']::DECIMAL(10, 2) AS amount,
       fields['arrival_airport'] AS arrival_airport,
       fields['boarding_no']::INTEGER AS boarding_no,
       fields['book_date']::TIMESTAMPTZ AS book_date,
       fields['book_ref'] AS book_ref,
       fields['city'] AS city,
       fields['contact_data'] AS contact_data,
       fields['coordinates_lat']::DOUBLE AS coordinates_lat,
       fields['coordinates_lon']::DOUBLE AS coordinates_lon,
       fields['departure_airport'] AS departure_airport,
       fields['fare_conditions'] AS fare_conditions,
       fields['flight_id']::BIGINT AS flight_id,
       fields['flight_no'] AS flight_no,
       fields['model'] AS model,
       fields['passenger_id'] AS passenger_id,
       fields['passenger_name'] AS passenger_name,
       fields['range_km']::INTEGER AS range_km,
       fields['scheduled_arrival']::TIMESTAMPTZ AS scheduled_arrival,
       fields['scheduled_departure']::TIMESTAMPTZ AS scheduled_departure,
       fields['seat_no'] AS seat_no,
       fields['status'] AS status,
       fields['ticket_no'] AS ticket_no,
       fields['timezone'] AS timezone,
       fields['total_amount']::DECIMAL(10, 2) AS total_amount
FROM changes
