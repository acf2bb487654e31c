-- The aggregates of the daily summary, as a select list. Gross amounts are added in two parts so
-- that a total on a half cent doesn't depend on the order of the rows.
count(*) AS transaction_count,
count(DISTINCT customer_id) AS unique_customers,
sum(quantity)::BIGINT AS units_sold,
CASE WHEN isfinite(sum(gross_amount)) THEN round((
    sum(floor(gross_amount * 1024) / 1024) + sum(gross_amount - floor(gross_amount * 1024) / 1024)
)::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE ELSE sum(gross_amount) END AS gross_revenue,
round(sum(net_amount), 2) AS net_revenue
