SELECT src_seq FROM consignment_lines WHERE order_status = 'OK'
