"""Schema definitions for the input tables."""

from pyspark.sql import DataFrame

RAW_COLUMNS = ("id", "name", "ingredients", "steps", "source")
CATALOG_COLUMNS = ("rec_id", *RAW_COLUMNS)

RAW_RECIPES_SCHEMA = ", ".join(f"{column} string" for column in RAW_COLUMNS)
RECIPE_FILES_SCHEMA = "file_name string, delivered_at timestamp, csv_text string"
CATALOG_SCHEMA = "rec_id bigint, id string, name string, ingredients array<string>, steps string, source string"
EDITS_SCHEMA = (
    "edit_id bigint, rec_id bigint, edit_kind string, edited_at timestamp, received_at timestamp, "
    + RAW_RECIPES_SCHEMA
)
REQUESTS_SCHEMA = (
    "request_id bigint, session_id bigint, requested_at timestamp, received_at timestamp, "
    "keywords string, max_results int"
)
SELECTIONS_SCHEMA = (
    "selection_id bigint, request_id bigint, selected_at timestamp, received_at timestamp, "
    "name string"
)
TOKEN_VECTORS_SCHEMA = "token string, vector array<float>"


def require_raw_columns(recipes: DataFrame) -> None:
    """Raise ``ValueError`` if any of the five raw recipe columns is missing or not a string."""
    dtypes = dict(recipes.dtypes)
    if invalid_columns := [
        column for column in RAW_COLUMNS if dtypes.get(column) != "string"
    ]:
        raise ValueError(
            f"scraped recipes need these columns as strings: {', '.join(invalid_columns)}"
        )
