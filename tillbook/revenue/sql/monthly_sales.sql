SELECT *, date_trunc('month', event_date)::DATE AS event_month FROM ($finite_sales)
