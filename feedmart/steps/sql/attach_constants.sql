SELECT src_seq, distributor_id AS buyer_org_id, distributor_address_id AS address_id, country_id AS country_area_id
FROM data_lines, site WHERE is_consignment
