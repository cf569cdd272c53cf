SELECT passenger_id, passenger_name, spend,
       CASE WHEN p <= 0.05 THEN '5' WHEN p <= 0.1 THEN '10' WHEN p <= 0.25 THEN '25'
            WHEN p <= 0.5 THEN '50' ELSE '50+' END AS customer_group
FROM (SELECT *, percent_rank() OVER (ORDER BY spend DESC) AS p FROM passenger_totals)
