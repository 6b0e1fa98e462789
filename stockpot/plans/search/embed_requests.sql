SELECT request_id, tokens, known_count, vector FROM requests JOIN list_vectors USING (tokens)
