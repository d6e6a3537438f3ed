SELECT count(value_numeric) AS total_coins, avg(value_numeric) AS avg_value,
       (sum(weight) FILTER (value_numeric IS NOT NULL))::DECIMAL(20, 4) AS total_weight
FROM coins
