SELECT book_ref, total_amount, count(DISTINCT ticket_no) AS ticket_count,
       count(flight_id) AS segment_count, coalesce(sum(amount), 0)::DECIMAL(20, 2) AS segment_sum,
       (total_amount - segment_sum)::DECIMAL(20, 2) AS difference
FROM bookings
LEFT JOIN tickets USING (book_ref)
LEFT JOIN ticket_flights USING (ticket_no)
GROUP BY book_ref, total_amount
HAVING difference <> 0
