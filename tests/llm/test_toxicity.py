"""All insults and obfuscated spellings in this module are synthetic test data."""

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from castlake.llm import queries, toxicity
from castlake.llm.corpus import read_table
from castlake.llm.folding import fold
from castlake.llm.toxicity import LENGTH_SCALE, THRESHOLD, Lexicon, english_lexicon
from tests.llm.samples import documents, make_edge_case_documents, generate_text

LABEL_SCHEMA = "doc_id long, toxic int"


@pytest.mark.parametrize(
    "disguised",
    [
        "STUPID Loser!!!",
        "5tup1d 10s3r",
        "$tup!d lo$er",
        "ѕtuріd lоѕеr",
        "ｓｔｕｐｉｄ 𝐥𝐨𝐬𝐞𝐫",
        "stu\u200bpid, lo­ser$$$",
    ],
)
def test_fold_normalizes_obfuscated_spellings(disguised):
    assert fold(disguised) == fold("stupid loser")


def test_fold_preserves_numbers_and_accents():
    assert fold("Été: 455 €, $5!") == " été 455 5 "
    assert fold("") == fold(" ?! ") == " "


def test_matches_whole_words_and_allowlist_suppresses_only_its_own_span():
    score = english_lexicon().score
    assert score("The scumble was trashed.") == score("Empty the trash can.") == 0
    assert (
        score("Empty the trash can, trash.") == score("Empty the big can, trash.") > 0
    )
    assert score("what idiotic morons") > THRESHOLD


def test_score_is_normalized_by_text_length():
    score = english_lexicon().score
    insult = " you stupid idiot "
    assert score(insult) > THRESHOLD > score(generate_text(0, 5000) + insult) > 0
    assert score((generate_text(0, 50) + insult) * 100) > THRESHOLD


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from(["aa", "bb", "cc", "aax"]), max_size=12))
def test_scores_match_brute_force(words):
    lexicon = Lexicon.of({"aa*": 0.1, "bb": 0.2, "bb cc": 0.4}, ["cc bb", "aa bb cc"])

    def find_spans(*phrase):
        return [
            (i, i + len(phrase))
            for i in range(len(words))
            if tuple(words[i : i + len(phrase)]) == phrase
        ]

    allowed_spans = find_spans("cc", "bb") + find_spans("aa", "bb", "cc")
    spans_by_weight = {
        0.1: find_spans("aa") + find_spans("aax"),
        0.2: find_spans("bb"),
        0.4: find_spans("bb", "cc"),
    }
    total_weight = sum(
        weight
        for weight, spans in spans_by_weight.items()
        for start, end in spans
        if not any(
            allowed_start <= start and end <= allowed_end
            for allowed_start, allowed_end in allowed_spans
        )
    )
    assert lexicon.score(" ".join(words)) == pytest.approx(
        1 - math.exp(-total_weight / (1 + len(words) / LENGTH_SCALE))
    )


def test_fit_lexicon_learns_toxic_terms_but_not_co_occurring_words(spark):
    clean = [(100 + seed, generate_text(seed, 80)) for seed in range(200)]
    toxic = [
        (400 + seed, f"{generate_text(300 + seed, 80)} grobnik snarfel")
        for seed in range(30)
    ]
    near_duplicates = [
        (500 + seed, f"grobnik bystander onlooker snarfel {generate_text(seed, 3)}")
        for seed in range(20)
    ]
    labels = (
        [(row[0], 0) for row in clean]
        + [(row[0], 1) for row in toxic + near_duplicates]
        + [(None, 1), (1, 1)]
    )
    corpus = documents(
        spark, clean + toxic + near_duplicates + make_edge_case_documents()
    )
    lexicon = toxicity.fit_lexicon(
        corpus, spark.createDataFrame([*labels, (2, None)], LABEL_SCHEMA)
    )

    assert lexicon.score("such a gr0bnik") > THRESHOLD > lexicon.score("a bystander")
    filtered_df = toxicity.drop_toxic_documents(corpus, lexicon)
    assert filtered_df.columns == corpus.columns
    assert filtered_df.count() == len(clean) + len(make_edge_case_documents())


def test_empty_inputs(spark):
    lexicon = toxicity.fit_lexicon(
        documents(spark, []), spark.createDataFrame([], LABEL_SCHEMA)
    )
    assert lexicon == english_lexicon()
    assert toxicity.drop_toxic_documents(documents(spark, []), lexicon).count() == 0
    scores = (
        documents(spark, [(1, None), (2, "")])
        .select(toxicity.toxicity_score(spark, lexicon))
        .collect()
    )
    assert [score for (score,) in scores] == [0, 0]
    assert Lexicon.of({}).score("anything") == 0


def test_held_out_accuracy(spark, large_dir):
    scored = (
        queries.toxicity_scores(spark, large_dir)
        .join(read_table(spark, large_dir, "labels"), "doc_id")
        .toPandas()
    )
    held_out = scored[scored.held_out]
    recall_by_class = (
        (held_out.predicted == held_out.toxic).groupby(held_out.toxic).mean()
    )
    assert recall_by_class[0] > 0.98 and recall_by_class[1] > 0.9
