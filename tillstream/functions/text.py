"""Text tokenization."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, regexp_extract_all, transform

WORD_PATTERN = r"[\p{L}\p{Nd}]+"


def tokenize(text: Column | str) -> Column:
    """Split text into lowercase alphanumeric tokens, without accent folding or stemming."""
    return transform(
        regexp_extract_all(text, lit(WORD_PATTERN), 0), lambda token: lower(token)
    )
