SELECT * FROM csv_lines
