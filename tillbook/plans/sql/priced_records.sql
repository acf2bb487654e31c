-- The relation `timed` with date and amounts. Going through text rounds the shortest decimal form.
SELECT * REPLACE (
    if(isfinite(net_amount), round(net_amount::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE, net_amount)
        AS net_amount
)
FROM (
    SELECT *, event_time::DATE AS event_date, quantity * unit_price AS gross_amount,
        gross_amount * (1 - discount_pct) AS net_amount
    FROM timed
)
