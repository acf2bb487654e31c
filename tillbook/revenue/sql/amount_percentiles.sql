SELECT region, product_category, count(*) AS transaction_count, min(net_amount) AS min_amount,
    quantile_cont(net_amount, 0.25) AS p25, quantile_cont(net_amount, 0.5) AS p50,
    quantile_cont(net_amount, 0.75) AS p75, quantile_cont(net_amount, 0.99) AS p99,
    max(net_amount) AS max_amount
FROM ($finite_sales)
GROUP BY ALL
