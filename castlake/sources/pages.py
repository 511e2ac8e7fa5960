"""Parse raw pages into records.

A page is one catalogue API response: an envelope with up to 100 records in `data.results`.
Spark cannot prune columns inside JSON text, so each job declares a schema with only the record
fields it needs and the parser skips the rest.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    explode,
    posexplode,
    regexp_extract,
    to_json,
)
from pyspark.sql.types import (
    ArrayType,
    LongType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

from castlake.functions.json import nullable_struct, parse_object
from castlake.sources.catalogue import RESOURCE_LISTS, Dataset

# The catalogue API returns 100 records per page and truncates nested lists to 20 items.
PAGE_SIZE = 100
INLINE_LIMIT = 20

# A listing is one paginated result set: all characters, all events, or the cast of one event.
LISTING_KEY = ("dataset", "uploaded_at", "event_id")

INTEGER = LongType()
TEXT = StringType()
ANY_VALUE = VariantType()

ID_ONLY_RECORD = nullable_struct(id=INTEGER)
ANY_RECORD = MapType(TEXT, TEXT)
COUNTED_LISTS = {
    resource: nullable_struct(available=INTEGER) for resource in RESOURCE_LISTS
}
LINK_LIST = nullable_struct(
    available=INTEGER, items=ArrayType(nullable_struct(resourceURI=TEXT))
)

_LISTING_PAGE_PATTERN = r"^(?:characters/characters|events/events|event_characters/char_events_(\d+))_(\d+)\.json\z"
_OVERFLOW_PAGE_PATTERN = r"(?s)^char_events_(\d+)_.*\.json\z"


def parse_pages(
    pages: DataFrame, record_schema: StructType | MapType = ID_ONLY_RECORD
) -> DataFrame:
    """Add the parsed envelope as `response`, which is null unless the body is a single JSON object."""
    data_schema = nullable_struct(
        offset=INTEGER, total=INTEGER, count=INTEGER, results=ArrayType(record_schema)
    )
    response = parse_object(
        "body",
        nullable_struct(code=ANY_VALUE, status=TEXT, etag=TEXT, data=data_schema),
    )
    # The generator blocks predicate pushdown, so downstream filters do not each re-parse the JSON.
    return pages.select("*", explode(array(response)).alias("response"))


def records(pages: DataFrame, record_schema: StructType) -> DataFrame:
    """Return one row per record with the page columns (except `body`), its `position` in the page and its fields."""
    page_columns = [column for column in pages.columns if column != "body"]
    exploded_results = posexplode("response.data.results").alias("position", "record")
    return (
        parse_pages(pages, record_schema)
        .select(*page_columns, exploded_results)
        .select(*page_columns, "position", "record.*")
    )


def parse_overflow_records(pages: DataFrame, record_schema: StructType) -> DataFrame:
    """Parse overflow pages into records with their `event_id`, which is only available in the file name."""
    with_event_id = pages.withColumn("event_id", extract_overflow_event_id())
    return records(with_event_id.filter(col("event_id").isNotNull()), record_schema)


def extract_overflow_event_id() -> Column:
    """Extract the event id from a file name like char_events_<event id>_<page>.json; null if it doesn't match."""
    return regexp_extract("file_name", _OVERFLOW_PAGE_PATTERN, 1).try_cast("bigint")


def filter_listing_pages(pages: DataFrame) -> DataFrame:
    """Keep pages that follow their dataset's naming convention, adding `page` and `event_id` from the file name.

    `event_id` is null except on overflow pages.
    """
    path = concat_ws("/", "dataset", "file_name")
    capture_groups = {"event_id": 1, "page": 2}
    return pages.filter(path.rlike(_LISTING_PAGE_PATTERN)).withColumns(
        {
            name: regexp_extract(path, _LISTING_PAGE_PATTERN, group).try_cast("bigint")
            for name, group in capture_groups.items()
        }
    )


def extract_page_number() -> Column:
    """Extract the same `page` number as `filter_listing_pages`; null for pages that it filters out."""
    return regexp_extract(
        concat_ws("/", "dataset", "file_name"), _LISTING_PAGE_PATTERN, 2
    ).try_cast("bigint")


def in_dataset(dataset: Dataset) -> Column:
    return col("dataset") == dataset.name


def matches_name_pattern(dataset: Dataset) -> Column:
    """Check whether a page's file name matches the dataset's pattern, which is required for loading into silver."""
    return col("file_name").startswith(dataset.file_prefix) & col("file_name").endswith(
        ".json"
    )


def has_success_code() -> Column:
    """Check whether a parsed page's response code is the number 200. The string "200" does not match."""
    return to_json("response.code").try_cast("double").eqNullSafe(200)


def is_usable() -> Column:
    """Check whether a parsed page has a success code and a non-null (possibly empty) results array."""
    return has_success_code() & col("response.data.results").isNotNull()


def available_count_columns() -> list[Column]:
    """Return the total sizes of a character record's four resource lists, aliased to their silver column names."""
    return [
        col(f"{resource}.available").alias(f"{resource}_available")
        for resource in RESOURCE_LISTS
    ]
