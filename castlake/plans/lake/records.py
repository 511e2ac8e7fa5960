"""Tables for the character record fields that silver omits."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    get,
    inline,
    lit,
    schema_of_variant,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType

from castlake.functions.dates import parse_timestamp
from castlake.functions.json import nullable_struct
from castlake.functions.text import resource_id
from castlake.sources import pages, tables
from castlake.sources.catalogue import CHARACTERS, RESOURCE_LISTS
from castlake.sources.lake import Lake, Table
from castlake.sources.pages import ANY_VALUE, INTEGER, TEXT

_RESOURCE_ITEMS = ArrayType(nullable_struct(resourceURI=TEXT, name=TEXT, type=TEXT))
_FULL_RESOURCE_LIST = nullable_struct(
    available=INTEGER, returned=INTEGER, collectionURI=TEXT, items=_RESOURCE_ITEMS
)
_FULL_RECORD = nullable_struct(
    id=INTEGER,
    name=TEXT,
    description=TEXT,
    modified=TEXT,
    thumbnail=ANY_VALUE,
    resourceURI=TEXT,
    **dict.fromkeys(RESOURCE_LISTS, _FULL_RESOURCE_LIST),
    urls=ArrayType(nullable_struct(type=TEXT, url=TEXT)),
)
_RESOURCE_LINKS_RECORD = nullable_struct(
    id=INTEGER,
    **dict.fromkeys(
        RESOURCE_LISTS, nullable_struct(available=INTEGER, items=_RESOURCE_ITEMS)
    ),
)


def parse_full_records(character_pages: DataFrame) -> DataFrame:
    """Parse typed character records with all nested lists, keeping each record's source page and position."""
    thumbnail = col("thumbnail")
    thumbnail_struct = thumbnail.try_cast("struct<path: string, extension: string>")
    detail_links = F.filter("urls", lambda link: link["type"] == "detail")
    derived_columns = {
        "modified_at": parse_timestamp("modified"),
        # The API returns a thumbnail as either a path/extension struct or a full URL string.
        "thumbnail_url": coalesce(
            concat(thumbnail_struct["path"], lit("."), thumbnail_struct["extension"]),
            when(schema_of_variant(thumbnail) == "STRING", thumbnail.cast("string")),
        ),
        "detail_url": get(detail_links, 0)["url"],
    }
    source_pages = character_pages.select("uploaded_at", "file_name", "body")
    return pages.records(source_pages, _FULL_RECORD).withColumns(
        {**derived_columns, "thumbnail": thumbnail_struct}
    )


def compact_pages(
    lake: Lake, character_pages: DataFrame, snapshot: int | None = None
) -> DataFrame:
    """Write the full records partitioned by snapshot and return the stored rows for `snapshot` (all if None).

    Each task reads hundreds of pages and writes one file per snapshot, so no shuffle is needed.
    """
    records = parse_full_records(character_pages)
    return lake.replace(
        Table("silver/character_records", records.schema.toDDL()), records, snapshot
    )


def explode_resource_links(character_pages: DataFrame) -> DataFrame:
    """Explode each record's four resource lists into one row per item; `truncated` flags incomplete lists."""

    def build_links(kind: str) -> Column:
        items = coalesce(col(f"{kind}.items"), array())
        is_truncated = coalesce(col(f"{kind}.available") > size(items), lit(False))
        return transform(
            items,
            lambda item, position: struct(
                lit(kind).alias("kind"),
                position.alias("position"),
                resource_id(item["resourceURI"], kind).alias("resource_id"),
                item["name"].alias("resource_name"),
                item["type"].alias("resource_type"),
                is_truncated.alias("truncated"),
            ),
        )

    all_links = inline(concat(*map(build_links, RESOURCE_LISTS)))
    records = pages.records(character_pages, _RESOURCE_LINKS_RECORD)
    return records.select("uploaded_at", col("id").alias("character_id"), all_links)


def compact_character_records(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    snapshot: int | None = None,
) -> DataFrame:
    """Compact the small character page files into one table and return its identifying columns."""
    compacted = compact_pages(
        Lake.at(spark, root),
        tables.pages(spark, data_dir, CHARACTERS, snapshot=snapshot),
        snapshot,
    )
    return compacted.select(
        "uploaded_at",
        "file_name",
        "position",
        "id",
        "name",
        "modified_at",
        "thumbnail_url",
        "detail_url",
    )


def character_resource_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the comics, events, stories and series that each character record links to."""
    return explode_resource_links(tables.pages(spark, data_dir, CHARACTERS))
