SELECT rec_id, last_edit_id, vector, norm
FROM edited_catalog JOIN list_vectors ON ingredients = tokens
