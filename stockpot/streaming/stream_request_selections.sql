SELECT r.request_id, selection_id, requested_at, keywords, selected_at, name
FROM requests r LEFT JOIN selections s
    ON s.request_id = r.request_id
    AND epoch_us(selected_at) - epoch_us(requested_at) BETWEEN 0 AND 1800e6
