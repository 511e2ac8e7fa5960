from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from castlake.llm import decontamination
from castlake.llm.postings import Phrases, index_segment, search_segment
from tests.llm.samples import (
    tokenize_alphanumeric,
    documents,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)

BENCHMARK_SCHEMA = "item_id long, text string"


def is_subsequence(words, phrase):
    remaining = iter(words)
    return all(word in remaining for word in phrase)


def find_reference_matches(text, item, ngram_size, slop):
    """Return the word positions in minimal spans containing an item n-gram in order, with up to `slop` extra words."""
    words = tokenize_alphanumeric(text)
    item_words = tokenize_alphanumeric(item)
    hits = set()
    for offset in range(max(len(item_words) - ngram_size + 1, bool(item_words))):
        phrase = item_words[offset : offset + ngram_size]
        for start in (
            position for position, word in enumerate(words) if word == phrase[0]
        ):
            for end in range(
                start + len(phrase), min(start + len(phrase) + slop, len(words)) + 1
            ):
                span = words[start:end]
                has_shorter_match = is_subsequence(span[1:], phrase) or is_subsequence(
                    span[:-1], phrase
                )
                if is_subsequence(span, phrase) and not has_shorter_match:
                    hits.update(range(start, end))
    return hits


def texts_strategy(max_words):
    return st.lists(
        st.lists(st.sampled_from("abc"), max_size=max_words).map(" ".join),
        min_size=1,
        max_size=4,
    )


@settings(deadline=None, database=None, max_examples=400)
@given(texts_strategy(14), texts_strategy(6), st.integers(1, 4), st.integers(0, 3))
def test_phrase_and_proximity_search_matches_brute_force(
    texts, items, ngram_size, slop
):
    keys = [{"doc_id": doc_id, "text_hash": 0} for doc_id in range(len(texts))]
    (segment,) = index_segment(
        pa.record_batch({"document": keys, "text": [*map(str.encode, texts)]})
    ).to_struct_array()
    phrases = Phrases.windows_of(
        pa.table({"item_id": range(len(items)), "text": [*map(str.encode, items)]}),
        ngram_size,
    )
    matches = [
        match
        for batch in search_segment(segment, phrases, slop)
        for match in batch.to_pylist()
    ]
    assert {
        (match["document"]["doc_id"], match["item_id"], position)
        for match in matches
        for position in range(match["start"], match["end"])
    } == {
        (doc_id, item_id, position)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        for position in find_reference_matches(text, item, ngram_size, slop)
    }


@pytest.mark.parametrize(
    ("slop", "block_bytes"), [(0, decontamination.BLOCK_BYTES), (2, 300)]
)
def test_edge_case_documents_match_brute_force(spark, slop, block_bytes):
    question = "Which of these ten rivers is the longest one in the whole wide world?"
    suffix = " ".join(generate_text(6, 40_000).split()[-15:])
    items = [
        (2, question),
        (10, question),
        (10, question),
        (3, suffix),
        (4, "one"),
        (5, None),
        (6, "?"),
        (None, "x"),
    ]
    rows = make_edge_case_documents() + [
        (20, f"Intro. {question.upper().replace(' ', ', ')} {question}"),
        (21, "Which of these ten rivers is the longest"),
        (22, "in the whole wide world"),
        (23, question.replace("ten", "ten mighty blue")),
    ]
    corpus_df = documents(spark, rows)
    index_df = decontamination.build_index(corpus_df, segment_bytes=1000)
    benchmark_df = with_conflicting_columns(
        spark.createDataFrame(items, BENCHMARK_SCHEMA)
    )
    matches_df = decontamination.find_matches(
        index_df, benchmark_df, slop=slop, block_bytes=block_bytes
    )

    expected = []
    for doc_id, text in rows:
        hits = {
            item_id: find_reference_matches(text, item, 10, slop)
            for item_id, item in items
        }
        item_ids = sorted(
            str(item_id)
            for item_id, positions in hits.items()
            if positions and item_id is not None
        )
        expected.append(
            (
                doc_id,
                len(tokenize_alphanumeric(text)),
                len(set().union(*hits.values())),
                *item_ids,
            )
        )
    report = decontamination.summarize_contamination(index_df, matches_df).collect()
    assert Counter((*row[:3], *row.item_ids) for row in report) == Counter(expected)

    clean_df = decontamination.drop_contaminated(corpus_df, matches_df)
    assert clean_df.columns == corpus_df.columns
    assert Counter(row.doc_id for row in clean_df.collect()) == Counter(
        row[0] for row in expected if not row[2]
    )


@pytest.mark.parametrize(
    ("rows", "items"),
    [([], [(1, "a b")]), ([(1, "a b")], []), ([(1, None)], [(1, None)])],
)
def test_empty_corpus_or_benchmark_has_no_hits(spark, rows, items):
    index_df = decontamination.build_index(documents(spark, rows))
    matches_df = decontamination.find_matches(
        index_df, spark.createDataFrame(items, BENCHMARK_SCHEMA)
    )
    assert [
        row.n_hit
        for row in decontamination.summarize_contamination(
            index_df, matches_df
        ).collect()
    ] == [0] * len(rows)
