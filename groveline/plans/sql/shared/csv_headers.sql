SELECT file_name, width, column_no, cell AS name FROM csv_cells WHERE line_no = 1
