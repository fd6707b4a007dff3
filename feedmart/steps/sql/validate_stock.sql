SELECT src_seq, day, qty, day IS NOT NULL AND qty IS NOT NULL AS complete FROM staged_lines WHERE flow = 'CSTK'
