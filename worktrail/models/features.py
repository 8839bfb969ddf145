"""Bag-of-tokens job features. Feature hashing needs no vocabulary, so it handles unseen values."""

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column
from pyspark.sql.functions import array, concat, concat_ws, lit, year

from worktrail.functions.periods import null_if_placeholder_date
from worktrail.functions.text import words


def build_token_hasher(n_features: int = 2**15) -> HashingTF:
    """Build the pipeline stage that hashes ``tokens`` into a sparse binary ``features`` vector."""
    return HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=n_features, binary=True
    )


def plausible_start_year() -> Column:
    """Return the job's start year, or null if the date is missing or a placeholder."""
    return year(null_if_placeholder_date("fromDate"))


def job_tokens(**categories: Column) -> Column:
    """Tokenize the title and append a ``name=value`` token for each of the ``categories``."""
    tokens = (
        concat_ws("", lit(f"{name}="), value) for name, value in categories.items()
    )
    return concat(words("title"), array(*tokens))
