SELECT * FROM delivered_rows d
WHERE delivery_no = (SELECT max(delivery_no) FROM whole_deliveries WHERE file_date = d.file_date)
