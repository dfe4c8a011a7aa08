SELECT * EXCLUDE (row_no) FROM master
