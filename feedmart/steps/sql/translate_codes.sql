SELECT flow, src_seq, translation_id, event_code, event_type, reason_code2,
    if(translated, factor, NULL)::DECIMAL(18,3) AS multiplier
FROM translated_lines
