"""Small test corpora. All text is synthetic."""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = "doc_id long, text string"

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMNS = (
    "label",
    "score",
    "features",
    "document",
    "fingerprint",
    "component",
    "mask",
    "key",
    "segment",
    "training",
    "piece",
    "length",
    "offset",
    "size",
    "rank",
    "scan",
    "labels",
    "digest",
    "payload",
    "node",
    "level",
    "hash",
    "depth",
    "position",
    "count",
    "with.dot",
)

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed: int, n_words: int) -> str:
    """Generate sentences of synthetic words with a skewed frequency distribution."""
    rng = random.Random(seed)
    syllables = ["ba", "ne", "ko", "ru", "mi", "ta", "ve", "zo", "pe", "qua", "é", "ün"]
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return " ".join(
        word + rng.choices(["", ",", ".", ".\n"], [20, 2, 2, 1])[0] for word in words
    )


def make_edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return documents with null, empty, blank and very long text, null and duplicate ids, and duplicate rows."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\x0b"),
        (4, "ONE"),
        (5, "Ünïcödé ÉTÉ 東京\u00a0x \x00 emoji😀 under_score"),
        (6, generate_text(6, 40_000)),
        (7, "x" * 200_000),
        (8, generate_text(8, 60)),
        (8, generate_text(8, 60)),
        (9, generate_text(9, 60)),
        (9, generate_text(10, 60)),
        (None, generate_text(11, 60)),
        (None, None),
        (-12, generate_text(9, 60).upper().replace("É", "é").replace("Ü", "ü")),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame of up to three partitions, with extra columns whose names collide with the operators'."""
    return with_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA).coalesce(3)
    )


def tokenize_whitespace(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWERCASE_TABLE)
    )


def tokenize_alphanumeric(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        (text or "").translate(_ASCII_LOWERCASE_TABLE),
    )
