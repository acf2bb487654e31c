WITH sales AS ($merge_corrections)
SELECT * FROM ($summarized_sales)
