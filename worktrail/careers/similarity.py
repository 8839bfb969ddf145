"""Career similarity based on shared job titles."""

from pyspark.sql import DataFrame

from worktrail.functions.columns import all_not_null
from worktrail.operators.set_similarity import nearest_sets


def similar_careers(jobs: DataFrame, min_titles: int = 3) -> DataFrame:
    """Find the nearest neighbour of each person with at least ``min_titles`` distinct titles.

    ``similarity`` is the Jaccard similarity of the two title sets. It and ``similar_id`` are null
    if no candidate reaches 0.5. The search is exact; if several candidates tie, only one is
    returned.
    """
    person_titles = (
        jobs.where(all_not_null("id", "title"))
        .select("id", "title")
        .toDF("owner", "item")
    )
    return nearest_sets(person_titles, min_titles).withColumnsRenamed(
        {"owner": "id", "size": "n_titles", "partner": "similar_id"}
    )
