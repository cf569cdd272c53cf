SELECT customer_group, count(*) AS passengers, sum(flights_number)::BIGINT AS flights_number,
       sum(purchase_sum)::BIGINT AS spend, min(purchase_sum) AS min_spend,
       max(purchase_sum) AS max_spend,
       spend / nullif((SELECT sum(purchase_sum) FROM frequent_flyers), 0) AS spend_share
FROM frequent_flyers
GROUP BY customer_group
