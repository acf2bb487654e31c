SELECT * REPLACE (
    quantity::INTEGER AS quantity,
    unit_price::DOUBLE AS unit_price,
    discount_pct::DOUBLE AS discount_pct
)
FROM ($generate_sample_csv)
