"""Positional inverted index and phrase search for one segment of documents."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from castlake.llm.batches import (
    bounded_slices,
    lengths_to_offsets,
    cell_to_numpy,
    concat_ranges,
    to_wide_row,
)
from castlake.llm.corpus import KEY_TYPE
from castlake.llm.words import ALPHANUMERIC_RULE, split_words

# Positions are word offsets within the whole segment. `postings` holds the concatenated, delta-encoded
# posting lists of all terms, and `frequencies` holds the length of each list. Both are int32 arrays.
SEGMENT_SCHEMA = f"documents array<{KEY_TYPE}>, n_words array<long>, terms array<binary>, frequencies binary, postings binary"
MATCH_SCHEMA = f"document {KEY_TYPE}, item_id string, start long, end long"

_CHUNK_SIZE = 2**18
_TERM_STRIDE = 2**33


def index_segment(rows: pa.RecordBatch) -> pa.RecordBatch:
    """Build an inverted index over the `text` of a batch of documents, as one row of `SEGMENT_SCHEMA`."""
    words = split_words(rows["text"], ALPHANUMERIC_RULE)
    terms, term_ids = words.encoded()
    positions = (
        np.sort(term_ids.astype(np.int64) * _TERM_STRIDE + np.arange(len(term_ids)))
        % _TERM_STRIDE
    )
    return to_wide_row(
        documents=rows["document"],
        n_words=pa.array(words.lengths),
        terms=terms,
        frequencies=np.bincount(term_ids).astype(np.int32),
        postings=np.diff(positions, prepend=0).astype(np.int32),
    )


@dataclass(frozen=True)
class Phrases:
    """Query phrases. Phrase `p` is `words[starts[p]:][:lengths[p]]`, stored as indices into `terms`."""

    terms: pa.Array
    words: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    item_ids: pa.Array

    @classmethod
    def windows_of(cls, items: pa.Table, window: int) -> "Phrases":
        """Split each item's `text` into sliding windows of `window` words. A shorter, non-empty item is one phrase."""
        words = split_words(items["text"].combine_chunks(), ALPHANUMERIC_RULE)
        window_counts = np.maximum(words.lengths - window + 1, words.lengths > 0)
        item_indices = np.repeat(np.arange(len(items), dtype=np.int32), window_counts)
        starts = concat_ranges(words.bounds[:-1], window_counts).astype(np.int32)
        lengths = np.minimum(words.lengths, window).astype(np.int32)[item_indices]
        return cls(
            *words.encoded(),
            starts,
            lengths,
            item_indices,
            items["item_id"].combine_chunks(),
        )


class _PostingLists:
    """A segment's posting lists for the given terms, stored in one sorted array for vectorized lookups."""

    def __init__(self, segment: pa.StructScalar, terms: pa.Array):
        segment_frequencies = np.append(cell_to_numpy(segment["frequencies"]), 0)
        term_indices = (
            pc.index_in(terms, segment["terms"].values)
            .fill_null(len(segment_frequencies) - 1)
            .to_numpy()
        )
        self.frequencies = segment_frequencies[term_indices]
        self._starts = lengths_to_offsets(self.frequencies)[:-1] + 1
        positions = cell_to_numpy(segment["postings"]).cumsum(dtype=np.int32)
        keys = np.repeat(np.arange(len(terms)) * _TERM_STRIDE, self.frequencies)
        keys += positions[
            concat_ranges(
                lengths_to_offsets(segment_frequencies)[term_indices], self.frequencies
            )
        ]
        self._keys = np.concatenate(
            ([-_TERM_STRIDE], keys, [(len(terms) + 1) * _TERM_STRIDE])
        )

    def positions(self, terms: np.ndarray) -> np.ndarray:
        return (
            self._keys[concat_ranges(self._starts[terms], self.frequencies[terms])]
            % _TERM_STRIDE
        )

    def nearest(
        self, terms: np.ndarray, positions: np.ndarray, direction: int
    ) -> np.ndarray:
        """Return each term's nearest position, searching forwards (1) or backwards (-1); out of range if none exists."""
        base = terms.astype(np.int64) * _TERM_STRIDE
        indices = np.searchsorted(self._keys, base + positions + (direction < 0)) - (
            direction < 0
        )
        return self._keys.take(indices, mode="clip") - base


def search_segment(
    segment: pa.StructScalar, phrases: Phrases, slop: int
) -> Iterator[pa.RecordBatch]:
    """Yield the document spans in a segment that are covered by phrase matches, as rows of `MATCH_SCHEMA`."""
    if not len(phrases.starts):
        return
    postings = _PostingLists(segment, phrases.terms)
    doc_offsets = lengths_to_offsets(segment["n_words"].values.to_numpy())
    for phrase, anchor_offset, anchor in _find_candidates(postings, phrases, slop):
        first = anchor - anchor_offset
        last = anchor - anchor_offset + phrases.lengths[phrase] - 1
        if slop:
            phrase, first, last = _find_shortest_spans(
                postings, phrases, phrase, anchor_offset, anchor, slop
            )
        doc_indices = np.searchsorted(doc_offsets, first, "right") - 1
        within_doc = last < doc_offsets[doc_indices + 1]
        if within_doc.any():
            item, first, last = _merge_overlaps(
                phrases.items[phrase[within_doc]], first[within_doc], last[within_doc]
            )
            doc_indices = np.searchsorted(doc_offsets, first, "right") - 1
            columns = [
                segment["documents"].values.take(doc_indices),
                phrases.item_ids.take(item),
            ]
            spans = [
                first - doc_offsets[doc_indices],
                last + 1 - doc_offsets[doc_indices],
            ]
            yield pa.record_batch(
                [*columns, *spans], ["document", "item_id", "start", "end"]
            )


def _find_candidates(
    postings: _PostingLists, phrases: Phrases, slop: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Intersect each phrase's posting lists, shifted by word offset, in order of increasing term frequency.

    Yields phrase indices, the offset of each phrase's rarest word (the anchor), and the anchor positions for
    which every other word occurs within `slop` of its expected position.
    """
    missing_prefix_sum = lengths_to_offsets(postings.frequencies[phrases.words] == 0)
    candidates = np.flatnonzero(
        missing_prefix_sum[phrases.starts]
        == missing_prefix_sum[phrases.starts + phrases.lengths]
    )
    max_length = int(phrases.lengths.max())
    for batch in np.array_split(
        candidates, len(candidates) * max_length // _CHUNK_SIZE + 1
    ):
        # Pad short phrases by repeating the last word's offset, which adds no new constraint.
        offsets = np.minimum(np.arange(max_length), phrases.lengths[batch, None] - 1)
        terms = phrases.words[phrases.starts[batch, None] + offsets]
        frequency_order = np.argsort(postings.frequencies[terms], axis=1)
        offsets, terms = (
            np.take_along_axis(matrix, frequency_order, 1)
            for matrix in (offsets, terms)
        )
        anchor_counts = postings.frequencies[terms[:, 0]]
        for chunk in bounded_slices(anchor_counts, _CHUNK_SIZE):
            rows = np.repeat(np.arange(chunk.start, chunk.stop), anchor_counts[chunk])
            match_starts = postings.positions(terms[chunk, 0]) - offsets[rows, 0]
            for step in range(1, max_length):
                expected = match_starts + offsets[rows, step]
                is_match = (
                    postings.nearest(terms[rows, step], expected - slop, 1)
                    <= expected + slop
                )
                rows = rows[is_match]
                match_starts = match_starts[is_match]
            yield batch[rows], offsets[rows, 0], match_starts + offsets[rows, 0]


def _find_shortest_spans(
    postings: _PostingLists,
    phrases: Phrases,
    phrase: np.ndarray,
    anchor_offset: np.ndarray,
    anchor: np.ndarray,
    slop: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the candidates whose words occur in order with at most `slop` extra words, and their shortest spans."""

    def extend_match(
        phrase: np.ndarray, offset: np.ndarray, position: np.ndarray, direction: int
    ) -> np.ndarray:
        """Greedily extend each match to one end of its phrase, taking the nearest occurrence of each next word."""
        remaining = phrases.lengths[phrase] - 1 - offset if direction > 0 else offset
        position = position.copy()
        for step in range(1, remaining.max(initial=0) + 1):
            active = remaining >= step
            terms = phrases.words[
                phrases.starts[phrase[active]] + offset[active] + direction * step
            ]
            position[active] = postings.nearest(
                terms, position[active] + direction, direction
            )
        return position

    first = extend_match(phrase, anchor_offset, anchor, -1)
    last = extend_match(phrase, anchor_offset, anchor, 1)
    within_slop = last - first < phrases.lengths[phrase] + slop
    phrase = phrase[within_slop]
    # A forward pass followed by a backward pass gives a minimal span, regardless of which word was the anchor.
    last = extend_match(phrase, np.zeros_like(phrase), first[within_slop], 1)
    return phrase, extend_match(phrase, phrases.lengths[phrase] - 1, last, -1), last


def _merge_overlaps(
    item: np.ndarray, first: np.ndarray, last: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    order = np.lexsort((first, item))
    item = item[order]
    first = first[order]
    last = last[order]
    item_offsets = item.astype(np.int64) * _TERM_STRIDE
    running_max_end = np.maximum.accumulate(item_offsets + last)
    group_starts = np.flatnonzero(
        np.append(True, (item_offsets + first)[1:] > running_max_end[:-1])
    )
    return (
        item[group_starts],
        first[group_starts],
        np.maximum.reduceat(last, group_starts),
    )
