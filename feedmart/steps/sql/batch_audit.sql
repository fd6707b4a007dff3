SELECT first_batch_id + place AS batch_id, flow, 'FEED' AS source_system, if(place = 2, 'KO', 'OK') AS status,
    1::BIGINT AS attempts, if(place = 2, 'DrillFailure', NULL) AS error_code,
    if(place = 2, 'The stock flow was stopped after writing its lot nets', NULL) AS error_message
FROM next_batch,
    (VALUES (0, 'CIFP'), (1, 'LOT'), (2, 'CSTK'), (3, 'CSTK'), (4, 'CSAL'), (5, 'SSAL'), (6, 'STW')) runs(place, flow)
