import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from castlake.llm import queries, simhash
from castlake.llm.corpus import read_table
from tests.llm.samples import (
    documents,
    make_edge_case_documents,
    generate_text,
    tokenize_whitespace,
)


def plain_fingerprint(text):
    words = tokenize_whitespace(text)
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_groups(fingerprints, max_distance=3):
    groups = {value: {value} for value in fingerprints}
    for left, right in combinations(groups, 2):
        if (left ^ right).bit_count() <= max_distance and groups[left] is not groups[
            right
        ]:
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    return groups


def reference_simhash_result(rows):
    doc_fingerprints = [(doc_id, plain_fingerprint(text)) for doc_id, text in rows]
    groups = reference_groups(value for _, value in doc_fingerprints)

    def min_doc_id(value):
        return min(
            (
                doc_id
                for doc_id, other in doc_fingerprints
                if other in groups[value] and doc_id is not None
            ),
            default=None,
        )

    return Counter(
        (doc_id, f"{value:016x}", min_doc_id(value))
        for doc_id, value in doc_fingerprints
    )


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_covering_masks_guarantee_collision_within_hamming_distance(distance):
    masks = simhash.covering_masks(distance)
    assert len(masks) == 2 ** (distance + 1) - 1
    for bits in combinations(range(64), distance):
        difference = sum(1 << bit for bit in bits)
        assert any(not mask & difference for mask in masks)


@pytest.mark.parametrize("max_bucket", [simhash.MAX_BUCKET_SIZE, 20])
def test_clusters_match_brute_force_even_when_buckets_are_split(spark, max_bucket):
    rng = random.Random(0)

    def flip_bits(value, n_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    centre = rng.getrandbits(64)
    chain = [rng.getrandbits(64)]
    for _ in range(150):
        chain.append(flip_bits(chain[-1], rng.choice([3] * 9 + [4])))
    values = chain + [flip_bits(centre, rng.randint(0, 5)) for _ in range(900)]
    signed_df = spark.createDataFrame(
        [((value + 2**63) % 2**64 - 2**63,) for value in values], "fingerprint long"
    )

    clusters = {}
    for value, component in simhash.cluster_fingerprints(
        signed_df, 3, max_bucket
    ).collect():
        clusters.setdefault(component, set()).add(value % 2**64)
    expected = {
        frozenset(group)
        for group in reference_groups(values).values()
        if len(group) > 1
    }
    assert set(map(frozenset, clusters.values())) == expected


def test_fingerprints_text_spanning_multiple_hash_batches():
    texts = ["", generate_text(1, 300_000), "a b"]
    actual = simhash.fingerprints(
        pa.array([text.encode() for text in texts])
    ).to_pylist()
    assert [value % 2**64 for value in actual] == list(map(plain_fingerprint, texts))


def test_sample_groups_match_brute_force(spark, sample_dir):
    rows = read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    assert Counter(
        map(tuple, queries.simhash_groups(spark, sample_dir).collect())
    ) == reference_simhash_result(rows)


def test_edge_cases_match_brute_force_and_deduplicate_to_one_row_per_group(
    spark, tmp_path
):
    rows = make_edge_case_documents() + [
        (100 + seed, f"{generate_text(0, 2000)} edit{seed}") for seed in range(20)
    ]
    corpus = documents(spark, rows)
    corpus.write.parquet(f"{tmp_path}/documents.parquet")
    assert Counter(
        map(tuple, queries.simhash_groups(spark, str(tmp_path)).collect())
    ) == reference_simhash_result(rows)

    deduplicated_df = simhash.drop_near_duplicates(corpus)
    assert deduplicated_df.columns == corpus.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [1, 4, 5, 6, 7, 8, 9, None, -12, 100]
    )


def test_empty_input(spark):
    assert simhash.drop_near_duplicates(documents(spark, [])).count() == 0
