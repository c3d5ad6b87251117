"""Declared schemas of every table the jobs read or write.

Schemas are declared rather than inferred, so CSV and JSON files read back with
the same types they were written with.
"""

from __future__ import annotations

from pyspark.sql import types as T

RAW_BRANCHES_DDL = (
    "seq bigint, bank_name string, branch_name string, branch_url string, "
    "address string, rating double, review_count int"
)

RAW_REVIEWS_DDL = (
    "seq bigint, bank_name string, branch_name string, branch_address string, "
    "branch_url string, reviewer_name string, rating double, review_text string, "
    "review_date string, helpful_count int, response_from_owner string, scraped_at string"
)

PLACE_DETAILS_DDL = "seq bigint, url string, address string, phone string, scraped_at string, error string"

SAVED_PAGES_DDL = (
    "seq bigint, page_kind string, bank_name string, city string, url string, "
    "html string, fetched_at timestamp_ntz"
)

BRANCHES_ENRICHED_DDL = (
    "seq bigint, bank_name string, branch_name string, branch_url string, "
    "original_address string, enriched_address string, phone string, rating double, review_count int"
)

REVIEWS_CLEANED_DDL = RAW_REVIEWS_DDL + (
    ", review_date_normalized date, review_year int, review_month int"
)

STG_BRANCHES_DDL = (
    "id bigint, bank_name string, branch_name string, branch_url string, address string, "
    "rating double, review_count int, loaded_at timestamp_ntz"
)

STG_REVIEWS_DDL = (
    "id bigint, bank_name string, branch_name string, branch_address string, branch_url string, "
    "reviewer_name string, rating double, review_text string, review_date string, "
    "scraped_at timestamp_ntz, review_date_normalized date, review_year int, review_month int, "
    "loaded_at timestamp_ntz"
)

SENTIMENT_DDL = "review_id bigint, sentiment_label string, polarity_score double, subjectivity_score double"

TOPICS_DDL = (
    "topic_id int, sentiment_filter string, top_words string, word_weights string, created_at timestamp_ntz"
)

REVIEW_TOPICS_DDL = "review_id bigint, primary_topic int, topic_score double"


_TYPES = {
    "string": T.StringType(), "bigint": T.LongType(), "int": T.IntegerType(),
    "double": T.DoubleType(), "boolean": T.BooleanType(), "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(), "timestamp": T.TimestampType(),
}


def _type(name: str) -> T.DataType:
    name = name.strip()
    if name.startswith("array<") and name.endswith(">"):
        return T.ArrayType(_type(name[6:-1]))
    return _TYPES[name]


def struct(ddl: str) -> T.StructType:
    """The ``StructType`` of a flat ``name type, ...`` column list."""
    fields = []
    for part in ddl.split(","):
        name, typ = part.strip().split(" ", 1)
        fields.append(T.StructField(name, _type(typ), True))
    return T.StructType(fields)


def column_names(ddl: str) -> list[str]:
    return [f.name for f in struct(ddl).fields]
