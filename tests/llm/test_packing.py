import bisect
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from castlake.llm import packing, queries
from castlake.llm.corpus import read_table
from castlake.llm.subwords import subwords, tokenizer_path
from tests.llm.samples import documents, make_edge_case_documents

TEXT_FRAGMENTS = [
    "a",
    "The",
    "é",
    "ß",
    "×",
    "я",
    "東",
    "😀",
    " ",
    "  ",
    "\n",
    "\r",
    "\t",
    "\u00a0",
    "\u2003",
    "\u0085",
]
TEXT_FRAGMENTS += ["\x1c", "'", "'s", "re", ".", ",", "7", "_", "\x00", "<|endoftext|>"]


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(tokenizer_path())
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture
def many_ranges(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def count_sequences(packed, capacity):
    """Return the number of sequences, asserting that each is contiguous and within capacity."""
    sequence_lengths = defaultdict(int)
    for row in sorted(packed, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def count_best_fit_sequences(lengths, capacity):
    """Return the number of sequences used by sequential best-fit decreasing bin packing."""
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


def reference_chunks(rows, encode):
    for doc_id, text in rows:
        ids = np.array([*encode(text), 0], "<u4")
        ends = range((len(ids) - 1) % 2048 + 1, len(ids) + 1, 2048)
        for chunk_index, (start, end) in enumerate(zip([0, *ends], ends)):
            yield doc_id, chunk_index, start, end - start, ids[start:end].tobytes()


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join) | st.text(),
        min_size=1,
        max_size=4,
    )
)
def test_token_ids_match_reference_tokenizer(encode, texts):
    ids, bounds = subwords(tokenizer_path()).of_texts(
        pa.array([text.encode() for text in texts])
    )
    assert [token_ids.tolist() for token_ids in np.split(ids, bounds[1:-1])] == list(
        map(encode, texts)
    )


@pytest.mark.parametrize(
    "lengths",
    [
        np.random.default_rng(0)
        .lognormal(3, 1, 6000)
        .astype(int)
        .clip(1, 200)
        .tolist(),
        np.random.default_rng(1).integers(1, 201, 3000).tolist(),
        [1] * 5000 + [70] * 2000 + [200, 100, 100, 101, 99],
    ],
    ids=["skewed", "uniform", "ties"],
)
def test_packing_efficiency_is_close_to_sequential_best_fit(
    spark, many_ranges, lengths
):
    chunks_df = spark.createDataFrame(list(enumerate(lengths)), "id long, length long")
    packed = packing.pack_pieces(chunks_df, capacity=200).collect()
    assert sorted((row.id, row.length) for row in packed) == list(enumerate(lengths))
    assert count_sequences(packed, 200) <= 1.005 * count_best_fit_sequences(
        lengths, 200
    )


def test_packing_uses_best_fit_and_leaves_invalid_lengths_unassigned(spark):
    rows = [(length, "stale") for length in (6, 7, 8, 3, None, 0, 11)]
    chunks_df = spark.createDataFrame(rows, "length int, offset string")
    packed = {row.length: row for row in packing.pack_pieces(chunks_df, 10).collect()}
    assert (packed[3].sequence_id, packed[3].offset) == (packed[7].sequence_id, 7)
    assert [packed[length].sequence_id for length in (None, 0, 11)] == [None] * 3


def test_edge_case_documents_round_trip_through_sequences(spark, encode):
    packed = packing.pack_pieces(
        packing.chunk_documents(
            documents(spark, make_edge_case_documents()), tokenizer_path()
        )
    )
    ids = {
        row.sequence_id: bytes(row.ids)
        for row in packing.assemble_sequences(packed).collect()
    }
    unpacked = (
        (*row[:4], ids[row.sequence_id][4 * row.offset :][: 4 * row.length])
        for row in packed.collect()
    )
    assert Counter(unpacked) == Counter(
        reference_chunks(make_edge_case_documents(), encode)
    )


def test_sample_chunks_match_reference_and_pack_efficiently(spark, sample_dir, encode):
    packed = queries.packed_pieces(spark, sample_dir).collect()
    expected = reference_chunks(
        read_table(spark, sample_dir, "documents").select("doc_id", "text").collect(),
        encode,
    )
    assert Counter(row[:5] for row in packed) == Counter(
        (*chunk, zlib.crc32(ids)) for *chunk, ids in expected
    )
    assert count_sequences(packed, 2048) <= 1.005 * count_best_fit_sequences(
        [row.length for row in packed], 2048
    )


def test_empty_input(spark):
    assert (
        packing.pack_pieces(
            packing.chunk_documents(documents(spark, []), tokenizer_path())
        ).count()
        == 0
    )
