WITH marked AS (
    SELECT *, passenger_id IN (SELECT passenger_id FROM erasure_requests
                               WHERE passenger_id <> 'UNKNOWN') AS erased
    FROM vault_tickets
)
SELECT hash_key, load_date, load_end_date, ticket_no, book_ref,
       if(erased, NULL, passenger_id) AS passenger_id,
       if(erased, NULL, passenger_name) AS passenger_name,
       if(erased, NULL, contact_data) AS contact_data,
       erased
FROM marked
