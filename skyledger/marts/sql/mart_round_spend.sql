SELECT *, round(spend)::BIGINT AS purchase_sum FROM passenger_totals
