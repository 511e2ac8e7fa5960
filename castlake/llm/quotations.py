"""Reconstruct email and forum threads from quoted text alone, using only Spark SQL."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    btrim,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnull,
    length,
    lit,
    lower,
    max_by,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from castlake.operators.joins import null_safe_join
from castlake.operators.ranking import ordered_scan, with_row_numbers
from castlake.sources.scratch import materialize, materialize_with_metrics, release

_ATTRIBUTION = (
    r"(?md)^.*+(?<=(?:wrote|writes|schrieb|a écrit|escribió) ?: ?)\n(?=[ \t\n]*+>)"
)
_QUOTE_MARKS = r"^[ \t>]*"
_SENTENCE_END = r"[.!?]\s|[。！？]|\n\n"
_SENTENCE_SEPARATOR = "\x01"
_NON_WORD_PATTERN = r"[^\p{L}\p{N}\x01]+"

_MESSAGE_ORDER = ["sent_at", "message_id", "node"]


def build_conversations(messages: DataFrame) -> DataFrame:
    """Thread rows of `message_id`, `sent_at`, `role` and `text` into conversations and strip quoted text.

    Each output row has its unquoted `text`, its parent's id as `reply_to`, the `conversation_id` (the root
    message's id), its reply `depth` from the root, and a zero-based `position`. Positions are ordered by depth
    and then by time, so every message comes after its parent.

    A quote is attributed to the latest earlier message whose own text matches it in full. Failing that, each
    sentence is attributed to the latest earlier message that wrote it. The parent is the source of most of the
    shallowest matched quote level, so a message attaches to its grandparent if its parent is missing. A message
    with no matched quote starts a new conversation. Null text is treated as empty, null timestamps sort first,
    timestamp ties are broken by id, and rows with null or duplicate ids are treated as separate messages.
    """
    nodes_df = messages.select(
        monotonically_increasing_id().alias("node"),
        "message_id",
        "sent_at",
        "role",
        "text",
    )
    parsed_df = materialize(parse_quotes(nodes_df))
    edges_df = materialize(
        parsed_df.select(*_MESSAGE_ORDER).join(_find_parents(parsed_df), "node", "left")
    )
    ranked_df = with_row_numbers(
        edges_df.join(_find_roots(edges_df), "node"),
        ["root"],
        ["depth", *_MESSAGE_ORDER],
        "position",
    )
    position = (col("position") - 1).alias("position")
    return ranked_df.join(parsed_df.select("node", "role", "text"), "node").select(
        "conversation_id",
        position,
        "depth",
        "message_id",
        "reply_to",
        "sent_at",
        "role",
        "text",
    )


def parse_quotes(messages: DataFrame) -> DataFrame:
    """Strip quoted lines from `text` and add `levels`: the `sentences` at each quote `level` (0 is unquoted).

    Each sentence is stored as its `hash` and its length in `letters`. Sentences are normalized to lowercase
    letters and digits, so re-wrapping a quote or trimming it to a few sentences doesn't change their hashes.
    """
    text = replace(
        coalesce(col("text").cast("string"), lit("")), lit("\r\n"), lit("\n")
    )
    body = regexp_replace(text, _ATTRIBUTION, "")
    lines = col("levels")

    def parse_level(level: Column) -> Column:
        # Blank out lines from other quote levels so that they act as sentence boundaries.
        level_lines = transform(
            lines, lambda line: when(line.level == level, line.text).otherwise("")
        )
        return struct(
            level.alias("level"),
            _hash_sentences(array_join(level_lines, "\n")).alias("sentences"),
        )

    unquoted_lines = F.filter(lines, lambda line: line.level == 0)["written"]
    return (
        messages.withColumn("levels", transform(split(body, "\n"), _parse_line))
        .withColumn("text", btrim(array_join(unquoted_lines, "\n"), lit(" \t\n")))
        .withColumn("levels", transform(array_distinct(lines["level"]), parse_level))
    )


def _parse_line(line: Column) -> Column:
    prefix = regexp_extract(line, _QUOTE_MARKS, 0)
    level = length(prefix) - length(replace(prefix, lit(">")))
    return struct(
        level.alias("level"),
        line.alias("written"),
        substr(line, length(prefix) + 1).alias("text"),
    )


def _hash_sentences(text: Column) -> Column:
    # Remove spaces with a literal replace first, which leaves far fewer matches for the non-word regex.
    without_spaces = replace(
        regexp_replace(text, _SENTENCE_END, _SENTENCE_SEPARATOR), lit(" ")
    )
    sentences = array_remove(
        split(
            lower(regexp_replace(without_spaces, _NON_WORD_PATTERN, "")),
            _SENTENCE_SEPARATOR,
        ),
        "",
    )
    return transform(
        sentences,
        lambda sentence: struct(
            xxhash64(sentence).alias("hash"), length(sentence).alias("letters")
        ),
    )


def _find_parents(parsed_df: DataFrame) -> DataFrame:
    """Return the `parent` of each `node` that has a matched quote, with the parent's message id as `reply_to`.

    Most quotes match a full message and need only one row. Only the rest fall back to sentence-level matching.
    """
    levels_df = parsed_df.select(*_MESSAGE_ORDER, inline("levels")).filter(
        size("sentences") > 0
    )
    level_hashes_df = levels_df.select(
        *_MESSAGE_ORDER,
        "level",
        xxhash64("sentences").alias("hash"),
        lit(1).alias("letters")
    )
    matched_df = materialize(_attach_quote_sources(level_hashes_df))

    min_level_df = matched_df.groupBy("node").agg(F.min("level").alias("shallowest"))
    quoted_df = level_hashes_df.filter(col("level") > 0).join(
        min_level_df, "node", "left"
    )
    unmatched_df = quoted_df.filter(
        isnull("shallowest") | (col("level") < col("shallowest"))
    ).select("node", "level")
    excerpts_df, metrics = materialize_with_metrics(unmatched_df, n=count("*"))
    if metrics["n"]:
        sentences_df = levels_df.select(*_MESSAGE_ORDER, "level", inline("sentences"))
        quotes_df = materialize(
            sentences_df.join(excerpts_df, ["node", "level"], "left_semi")
        )
        originals_df = null_safe_join(
            sentences_df.filter("level = 0"),
            quotes_df.select("hash").distinct(),
            ["hash"],
            "left_semi",
        )
        matched_df = matched_df.union(
            _attach_quote_sources(originals_df.unionByName(quotes_df))
        )

    votes_df = matched_df.groupBy("node", "level", "source").agg(
        F.sum("letters").alias("letters")
    )
    parents_df = votes_df.groupBy("node").agg(
        max_by("source", struct(-col("level"), "letters", "source")).alias("source")
    )
    return parents_df.select(
        "node",
        col("source.node").alias("parent"),
        col("source.message_id").alias("reply_to"),
    )


def _attach_quote_sources(passages: DataFrame) -> DataFrame:
    """Match each quoted passage to the latest earlier message that wrote it (`source`), dropping unmatched quotes.

    Each unquoted occurrence of a passage gets a sequence number, and each quote takes the latest preceding number.
    Adding it to the join key avoids row explosion and skew on hot keys, such as a greeting in a million messages.
    """
    flagged_df = passages.withColumn("is_own", col("level") == 0)
    running_counts = {"writing": col("is_own").cast("long")}
    numbered_df = materialize(
        ordered_scan(
            flagged_df, ["hash"], [*_MESSAGE_ORDER, "is_own", "level"], running_counts
        )
    )
    originals_df = numbered_df.filter("is_own").select(
        "hash", "writing", struct(*_MESSAGE_ORDER).alias("source")
    )
    quotes_df = numbered_df.filter(~col("is_own")).select(
        "node", "level", "letters", "hash", "writing"
    )
    return null_safe_join(quotes_df, originals_df, ["hash", "writing"]).select(
        "node", "level", "letters", "source"
    )


def _find_roots(edges_df: DataFrame) -> DataFrame:
    """Compute each `node`'s `root`, `conversation_id` and `depth` by pointer doubling."""
    is_root = col("parent").isNull()
    state_df = edges_df.select(
        "node",
        coalesce("parent", "node").alias("root"),
        col("message_id").alias("conversation_id"),
        (~is_root).cast("long").alias("depth"),
        is_root.alias("arrived"),
    )
    updated_cols = [
        col("above.root"),
        col("above.conversation_id"),
        col("depth") + col("above.depth"),
    ]
    has_unresolved = True
    while has_unresolved:
        ancestors_df = state_df.select(
            col("node").alias("root"), struct("*").alias("above")
        )
        updated_df = null_safe_join(
            state_df.filter(~col("arrived")), ancestors_df, ["root"]
        ).select("node", *updated_cols, "above.arrived")
        next_state_df, metrics = materialize_with_metrics(
            state_df.filter("arrived").union(updated_df), n=count_if(~col("arrived"))
        )
        release(state_df)
        state_df = next_state_df
        has_unresolved = metrics["n"] > 0
    return state_df.drop("arrived")
