SELECT flow, src_seq, document_type, owner, reason_code, qty FROM translated_lines WHERE NOT translated
