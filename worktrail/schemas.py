"""Schema definitions. All fields are nullable."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_ID = StructField("id", StringType())
_NAMES = [StructField("firstName", StringType()), StructField("lastName", StringType())]

JOB = StructType(
    [
        StructField("title", StringType()),
        StructField("location", StringType()),
        StructField("salary", LongType()),
        StructField("fromDate", DateType()),
        StructField("toDate", DateType()),
    ]
)
PROFILE = StructType([*_NAMES, StructField("jobHistory", ArrayType(JOB))])
RECORD = StructType([_ID, StructField("profile", PROFILE)])
FLAT_JOB = StructType([_ID, *_NAMES, *JOB.fields])
BEST_PAID_JOB = StructType([*FLAT_JOB.fields, StructField("year", IntegerType())])
UPDATE = StructType(
    [
        StructField("update_id", LongType()),
        _ID,
        StructField("updated_at", TimestampType()),
        StructField("received_at", TimestampType()),
        StructField("deleted", BooleanType()),
        StructField("profile", PROFILE),
    ]
)
DELIVERED_LINE = StructType(
    [
        StructField("line_id", LongType()),
        StructField("file_name", StringType()),
        StructField("line", StringType()),
    ]
)
OCCUPATION = StructType(
    [
        StructField("occupation_id", LongType()),
        StructField("parent_id", LongType()),
        StructField("occupation_name", StringType()),
    ]
)
TITLE_LABEL = StructType([JOB["title"], OCCUPATION["occupation_id"]])
PRICE_LEVEL = StructType(
    [StructField("period_start", DateType()), StructField("index_value", DoubleType())]
)
ID_REVIEW = StructType(
    [
        StructField("review_id", LongType()),
        StructField("left_id", StringType()),
        StructField("right_id", StringType()),
        StructField("same_person", BooleanType()),
    ]
)

PERSON_FIELDS = ("id", "firstName", "lastName")
JOB_FIELDS = tuple(JOB.names)

# Sentinel id that upstream systems assign to people they could not identify.
PLACEHOLDER_ID = "00000000-0000-0000-0000-000000000000"
