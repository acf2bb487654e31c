SELECT * FROM ($valid_transactions) WHERE isfinite(gross_amount)
