SELECT * FROM accepted_lines
UNION ALL BY NAME
SELECT row_no, file_name, reject_reason FROM judged_lines WHERE reject_reason IS NOT NULL
