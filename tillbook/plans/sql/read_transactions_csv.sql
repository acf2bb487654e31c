SELECT * EXCLUDE (file_name, line_no, line_text) FROM ($landed_records)
