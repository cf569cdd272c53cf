SELECT *, (row_number() OVER (PARTITION BY passenger_id, direction
                              ORDER BY segment_count DESC, airport_code))::INTEGER AS airport_rank
FROM passenger_airport_counts
