WITH records AS ($landed_records), contents AS (
    SELECT *, count(*) OVER (PARTITION BY file_name) AS lines
    FROM (SELECT DISTINCT file_name, line_text FROM ($cleaned_records))
)
SELECT a.file_name AS file_a, b.file_name AS file_b, a.lines AS lines_a, b.lines AS lines_b,
    count(*) AS shared_lines,
    CASE WHEN count(*) = a.lines AND count(*) = b.lines THEN 'identical'
        WHEN count(*) IN (a.lines, b.lines) THEN 'contained'
        ELSE 'overlapping' END AS relation
FROM contents a JOIN contents b ON a.line_text = b.line_text AND a.file_name < b.file_name
GROUP BY a.file_name, b.file_name, a.lines, b.lines
HAVING 2 * count(*) >= least(a.lines, b.lines)
