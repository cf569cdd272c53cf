SELECT passenger_id, passenger_name, spend, rank() OVER (ORDER BY spend DESC) AS spend_rank,
       percent_rank() OVER (ORDER BY spend DESC) AS gmv_percentile
FROM passenger_totals
