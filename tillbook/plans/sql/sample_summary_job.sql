WITH records AS (SELECT *, NULL::VARCHAR AS _corrupt_record FROM ($generate_transactions)),
    sales AS ($cleaned_records)
SELECT * FROM ($summarized_sales)
