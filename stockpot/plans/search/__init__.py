"""Single-query and batch search jobs."""
