SELECT file_name, line_no, line FROM order_feed WHERE line_no <> 0
