SELECT *
FROM pair_directions
WHERE coalesce(date_out, date_in) IS NOT NULL
