SELECT event_month, country,
    round(sum(if(payment_method = 'credit', net_amount, 0)), 2) AS credit_revenue,
    round(sum(if(payment_method = 'debit', net_amount, 0)), 2) AS debit_revenue,
    round(sum(if(payment_method = 'mobile', net_amount, 0)), 2) AS mobile_revenue,
    round(sum(if(payment_method = 'bank_transfer', net_amount, 0)), 2) AS bank_transfer_revenue,
    round(sum(if(payment_method = 'on_account', net_amount, 0)), 2) AS on_account_revenue,
    round(sum(if(payment_method = 'voucher', net_amount, 0)), 2) AS voucher_revenue,
    round(sum(if(
        payment_method IN ('credit', 'debit', 'mobile', 'bank_transfer', 'on_account', 'voucher'),
        0, net_amount
    )), 2) AS other_revenue,
    round(sum(net_amount), 2) AS net_revenue
FROM ($monthly_sales)
GROUP BY ALL
