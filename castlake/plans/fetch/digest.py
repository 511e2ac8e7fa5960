"""Page summaries that let all fetch plans and checks share a single parse of each page."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from castlake.functions.json import nullable_struct
from castlake.sources.pages import (
    ID_ONLY_RECORD,
    INTEGER,
    TEXT,
    has_success_code,
    is_usable,
    parse_pages,
)

# The widest record schema that any plan or check reads.
EVENT_SIZE_SCHEMA = nullable_struct(
    id=INTEGER, characters=nullable_struct(available=INTEGER, collectionURI=TEXT)
)


def with_page_summary(
    pages_df: DataFrame, record_schema: StructType = ID_ONLY_RECORD
) -> DataFrame:
    """Add each page's status columns, `offset`, `total`, `count` and `results`. No-op if already summarized."""
    if has_page_summary(pages_df):
        return pages_df
    return parse_pages(pages_df, record_schema).select(
        *pages_df.columns,
        col("response").isNotNull().alias("readable"),
        (has_success_code() & (col("response.status") == "Ok")).alias("succeeded"),
        is_usable().alias("usable"),
        col("response.code").cast("string").alias("code"),
        "response.data.*",
    )


def has_page_summary(pages_df: DataFrame) -> bool:
    """Return whether `with_page_summary` has already been applied to `pages_df`."""
    return {"readable", "usable", "results"} <= set(pages_df.columns)
