"""Tokenization of ingredient text.

A token is a whole phrase such as ``olive oil``. The strict tokenizer does no trimming or case
folding. Recipes and search queries both use it, so the same text always gives the same tokens.
"""

import string
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Scraped lists look like 'olive oil', 'salt': quoted phrases separated by a comma and a space.
QUOTE = "'"
SEPARATOR = ", "
CURLY_QUOTES = "‘’"

# Preparation notes that appear in scraped lists as if they were ingredients.
PREPARATION_NOTES = (" skin off", " bone out", " from sustainable sources", " minced")


def strip_characters(text: Column | str, characters: str = QUOTE) -> Column:
    """Remove every occurrence of the given characters, including inside words."""
    stripped = F.col(text) if isinstance(text, str) else text
    for character in characters:
        stripped = F.replace(stripped, F.lit(character))
    return stripped


def split_tokens(text: Column | str, separator: str = SEPARATOR) -> Column:
    """Split on the literal ``separator``. Empty tokens are kept, so ``""`` gives ``[""]``."""
    return F.split(text, f"\\Q{separator}\\E")


def tokenize(
    text: Column | str, separator: str = SEPARATOR, quotes: str = QUOTE
) -> Column:
    """Return the tokens in ascending byte order, keeping duplicates; null for null text."""
    return F.sort_array(split_tokens(strip_characters(text, quotes), separator))


def tokenize_keywords(keywords: Column | str) -> Column:
    """Tokenize a search query. Null keywords give an empty array."""
    return F.coalesce(tokenize(keywords), F.array())


def tokenize_lenient(keywords: Column | str) -> Column:
    """Tokenize a query, normalizing ASCII case, curly quotes, whitespace and comma spacing."""
    unquoted = strip_characters(keywords, QUOTE + CURLY_QUOTES)
    lowercased = F.translate(unquoted, string.ascii_uppercase, string.ascii_lowercase)
    normalized = F.trim(
        F.regexp_replace(lowercased, "[ \t\r\n\N{NO-BREAK SPACE}]+", " ")
    )
    return F.coalesce(
        F.sort_array(F.array_remove(F.split(normalized, " ?, ?"), "")), F.array()
    )


def remove_notes(
    tokens: Column | str, notes: Sequence[str] = PREPARATION_NOTES
) -> Column:
    """Drop tokens listed in ``notes``, preserving the order and duplicates of the rest."""
    return F.filter(tokens, lambda token: ~token.isin(*notes))


def token_set(tokens: Column | str) -> Column:
    """Return the distinct tokens in ascending order."""
    return F.sort_array(F.array_distinct(tokens))


def ingredient_set(tokens: Column | str) -> Column:
    """Return the distinct non-empty tokens in ascending order."""
    return F.array_remove(token_set(tokens), "")


def plain_form(token: Column | str) -> Column:
    """Apply NFKC and lowercasing, strip brackets and curly quotes, and collapse whitespace."""

    @F.pandas_udf(StringType())
    def normalize_and_lowercase(tokens: pd.Series) -> pd.Series:
        return tokens.str.normalize("NFKC").str.lower()

    stripped = strip_characters(normalize_and_lowercase(token), "[]" + CURLY_QUOTES)
    return F.trim(F.regexp_replace(stripped, "[ \t\r\n]+", " "))


def digest(value: Column | str) -> Column:
    """Hash a long string or array to a 32-byte SHA-256 join key. Null gets its own digest."""
    return F.unhex(F.sha2(F.to_json(F.array(value)), 256))
