SELECT file_path, line_no, line_text, fault
FROM checked_lines WHERE fault IS NOT NULL AND folder <> 'rates/'
