SELECT src_seq, customer_key, org_id, has_customer AS found, if(has_customer, org_type, NULL) AS org_type
FROM street_lines
