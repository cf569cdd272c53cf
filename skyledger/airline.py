"""Model of the airline's eight source tables and the 43 vault tables that store their history."""

from datetime import UTC, datetime

from skyledger.model import Model

# When the source tables were exported, and the logical time of the standard mart run.
EXPORT_TIMESTAMP = datetime(2025, 4, 24, tzinfo=UTC)
RUN_TIMESTAMP = datetime(2025, 5, 1, tzinfo=UTC)

# Placeholder passenger_id for tickets with an unidentified passenger.
PLACEHOLDER_PASSENGER = "UNKNOWN"

# Ticket columns that contain personally identifiable information.
PII_COLUMNS = ("passenger_id", "passenger_name", "contact_data")

_AIRPORTS = {
    "name": "airports",
    "hub": "hub_airports_data",
    "satellite_prefix": "sat_airport_data",
    "key": ["airport_code"],
    "columns": {
        "airport_code": "char(3)",
        "airport_name": "string",
        "city": "string",
        "coordinates_lon": "double",
        "coordinates_lat": "double",
        "timezone": "string",
    },
}

_AIRCRAFTS = {
    "name": "aircrafts",
    "hub": "hub_aircrafts_data",
    "satellite_prefix": "sat_aircrafts_data",
    "key": ["aircraft_code"],
    "columns": {"aircraft_code": "char(3)", "model": "json", "range_km": "int"},
}

_SEATS = {
    "name": "seats",
    "key": ["aircraft_code", "seat_no"],
    "columns": {
        "aircraft_code": "char(3)",
        "seat_no": "varchar(4)",
        "fare_conditions": "varchar(10)",
    },
    "links": [
        {
            "name": "link_seats_aircrafts_data",
            "role": "aircraft",
            "parent": "aircrafts",
            "columns": ["aircraft_code"],
        },
    ],
}

_FLIGHTS = {
    "name": "flights",
    "key": ["flight_id"],
    "columns": {
        "flight_id": "bigint",
        "flight_no": "char(6)",
        "scheduled_departure": "timestamp",
        "scheduled_arrival": "timestamp",
        "departure_airport": "char(3)",
        "arrival_airport": "char(3)",
        "status": "varchar(20)",
        "aircraft_code": "char(3)",
        "actual_departure": "timestamp?",
        "actual_arrival": "timestamp?",
    },
    "links": [
        {
            "name": "link_flights_airport_data_departure",
            "role": "departure",
            "parent": "airports",
            "columns": ["departure_airport"],
        },
        {
            "name": "link_flights_airport_data_arrival",
            "role": "arrival",
            "parent": "airports",
            "columns": ["arrival_airport"],
        },
        {
            "name": "link_flights_aircrafts_data",
            "role": "aircraft",
            "parent": "aircrafts",
            "columns": ["aircraft_code"],
        },
    ],
}

_BOOKINGS = {
    "name": "bookings",
    "key": ["book_ref"],
    "columns": {
        "book_ref": "char(6)",
        "book_date": "timestamp",
        "total_amount": "decimal(10,2)",
    },
}

_TICKETS = {
    "name": "tickets",
    "key": ["ticket_no"],
    "columns": {
        "ticket_no": "char(13)",
        "book_ref": "char(6)",
        "passenger_id": "varchar(20)",
        "passenger_name": "string",
        "contact_data": "json?",
    },
    "links": [
        {
            "name": "link_tickets_bookings",
            "role": "booking",
            "parent": "bookings",
            "columns": ["book_ref"],
        },
    ],
}

_TICKET_FLIGHTS = {
    "name": "ticket_flights",
    "key": ["ticket_no", "flight_id"],
    "columns": {
        "ticket_no": "char(13)",
        "flight_id": "bigint",
        "fare_conditions": "varchar(10)",
        "amount": "decimal(10,2)",
    },
    "links": [
        {
            "name": "link_ticket_flights_tickets",
            "role": "ticket",
            "parent": "tickets",
            "columns": ["ticket_no"],
        },
        {
            "name": "link_flights_ticket_flights",
            "role": "flight",
            "parent": "flights",
            "columns": ["flight_id"],
            "key_inputs": [["flight_id"], ["ticket_no", "flight_id"]],
        },
    ],
}

_BOARDING_PASSES = {
    "name": "boarding_passes",
    "key": ["ticket_no", "flight_id"],
    "columns": {
        "ticket_no": "char(13)",
        "flight_id": "bigint",
        "boarding_no": "int",
        "seat_no": "varchar(4)",
    },
    "links": [
        {
            "name": "link_ticket_flights_boarding_passes",
            "role": "segment",
            "parent": "ticket_flights",
            "columns": ["ticket_no", "flight_id"],
            "key_inputs": [["ticket_no"], ["flight_id"]],
        },
    ],
}

AIRLINE_MODEL = Model.from_dict(
    {
        "entities": [
            _AIRPORTS,
            _AIRCRAFTS,
            _SEATS,
            _FLIGHTS,
            _BOOKINGS,
            _TICKETS,
            _TICKET_FLIGHTS,
            _BOARDING_PASSES,
        ]
    }
)
