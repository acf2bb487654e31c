WITH later_files AS (
    SELECT file_name FROM landing_lines
    GROUP BY file_name HAVING min(received_at) >= TIMESTAMP '2024-03-01'
), records AS (
    SELECT * FROM ($landed_records) SEMI JOIN later_files USING (file_name)
), sales AS ($cleaned_records)
SELECT * FROM ($summarized_sales)
