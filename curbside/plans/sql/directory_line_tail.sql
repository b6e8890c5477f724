-- Every line of every file unchanged.
SELECT file_name, line_number, line FROM text_lines
