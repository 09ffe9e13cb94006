SELECT file_id, line_no, line, reason FROM @checked_records WHERE reason IS NOT NULL
