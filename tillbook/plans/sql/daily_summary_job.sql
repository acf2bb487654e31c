WITH records AS ($landed_records), sales AS ($cleaned_records)
SELECT * FROM ($summarized_sales)
