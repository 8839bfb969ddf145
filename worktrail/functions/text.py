"""Text normalization and tokenization."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    length,
    lit,
    lower,
    octet_length,
    pandas_udf,
    regexp_extract_all,
    regexp_replace,
    trim,
    when,
)


def normalize_text(text: Column | str) -> Column:
    """Lowercase the text, collapse whitespace to single spaces and trim it."""
    return trim(regexp_replace(lower(text), r"[ \t\r\n]+", " "))


def normalize_nfkc(text: Column) -> Column:
    """Apply Unicode NFKC normalization, for which Spark has no built-in function.

    This uses a pandas UDF, so apply it to distinct values rather than to every row. ASCII text is
    already normalized and is not sent to the Python workers.
    """

    @pandas_udf("string")
    def nfkc(texts: pd.Series) -> pd.Series:
        return texts.str.normalize("NFKC")

    non_ascii_text = when(octet_length(text) > length(text), text)
    return coalesce(nfkc(non_ascii_text), text)


def words(text: Column | str) -> Column:
    """Split text into lowercase alphanumeric tokens, returning an empty array for null."""
    return regexp_extract_all(
        lower(coalesce(text, lit(""))), lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )
