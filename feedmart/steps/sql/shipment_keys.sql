SELECT c.src_seq, shipment_status AS status, distributor_id AS to_org_id, distributor_address_id AS address_id,
    9999::BIGINT AS facility_id, missing
FROM consignment_lines c LEFT JOIN reject_texts r ON r.src_seq = c.src_seq AND reject_table = 'SHIPMENT_REJECT'
