"""Input validation that splits raw lines into typed records and quarantined lines."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from worktrail.quality.lines import with_status
from worktrail.sources.files import require_path_absent
from worktrail.sources.json_lines import parse_lines


@dataclass(frozen=True)
class ValidationResult:
    """The stored validation output. Every non-blank line is either accepted or quarantined."""

    statuses: DataFrame
    accepted: DataFrame
    quarantined: DataFrame


def validate_lines(lines: DataFrame, output_path: str) -> ValidationResult:
    """Validate ``lines`` (``line_id``, ``file_name``, ``line``) and write results to a new path.

    Both outputs are written in a single pass with no shuffle, so they are always consistent.
    The ``outcome=accepted`` partition holds the nested records, ``outcome=quarantined`` the raw
    text of rejected lines, and ``outcome=blank`` the line ids of blank lines.
    """
    spark = lines.sparkSession
    require_path_absent(spark, output_path)
    lineage_cols = ["line_id", "file_name"]
    is_valid = col("status") == "ok"
    is_blank = col("status") == "blank"
    validated = parse_lines(with_status(lines)).select(
        *lineage_cols,
        "status",
        when(is_valid, col("id")).alias("id"),
        when(is_valid, col("profile")).alias("profile"),
        when(~is_valid & ~is_blank, col("line")).alias("line"),
        when(is_valid, "accepted")
        .when(is_blank, "blank")
        .otherwise("quarantined")
        .alias("outcome"),
    )
    validated.write.parquet(output_path, partitionBy="outcome")
    stored = spark.read.schema(validated.schema).parquet(output_path)
    outcome = col("outcome")
    return ValidationResult(
        statuses=stored.select(*lineage_cols, "status"),
        accepted=stored.where(outcome == "accepted").select(
            *lineage_cols, "id", "profile"
        ),
        quarantined=stored.where(outcome == "quarantined").select(
            *lineage_cols, "line", "status"
        ),
    )
