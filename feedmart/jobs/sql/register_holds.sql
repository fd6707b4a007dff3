SELECT * FROM hold_requests
