"""Toxicity scoring with a weighted lexicon, matched in a single Aho-Corasick pass over normalised text.

A text's evidence is the total weight of its matches divided by `1 + words / LENGTH_SCALE`, and its score is
`1 - exp(-evidence)`. Matches inside an exception phrase are ignored. Labelled documents can be used to extend
the built-in English lexicon to other languages in the corpus and to adjust its weights.
"""

import math
from collections import Counter
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import cached_property, partial

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, xxhash64

from castlake.llm.batches import map_segments, of_texts
from castlake.llm.corpus import sample_labelled_documents, spread
from castlake.llm.folding import fold
from castlake.sources.scratch import materialize_with_metrics, release

THRESHOLD = 0.3
LENGTH_SCALE = 200
MAX_TRAINING_ROWS = 40_000
MAX_LEARNT_ENTRIES = 20_000

# Abusive English terms by weight, from often harmless words to threats. A trailing * matches any suffix.
_ABUSIVE_TERMS_BY_WEIGHT = {
    0.3: "clown, clowns, creep, disgusting, dumb, filth, fool, freak, garbage, jerk, pathetic, stupid, trash, "
    "ugly, useless, vermin, vile, worthless, shut up",
    0.6: "bastard*, bullshit, cretin*, degenerate, dimwit*, halfwit*, idiot*, imbecil*, loser, losers, lowlife*, "
    "moron*, scum, scumbag*, go to hell, hate you, nobody likes you, waste of space",
    1.2: "asshole*, bitch*, dickhead*, dumbass*, fuck*, motherfuck*, slut, subhuman*, whore, piece of shit",
    2.4: "deserve to die, drop dead, go die, hope you die, kill yourself, will kill you",
}
# Harmless phrases that contain a lexicon entry.
_ALLOWED_PHRASES = (
    "circus clown, class clown, clown fish, degenerate case, degenerate matter, drop dead gorgeous, dumb luck, "
    "dumb terminal, feature creep, fool proof, freak accident, garbage bag, garbage can, garbage collection, "
    "garbage collector, garbage truck, idiot proof, jerk chicken, knee jerk, loser tree, pathetic fallacy, "
    "pond scum, scope creep, soap scum, take out the trash, trash bag, trash bin, trash can, ugly duckling"
)

_STEM_LENGTHS = (5, 7)
_MIN_TOXIC_DOCUMENTS = 2
_MIN_LIFT = 4
_REGULARIZATION = 1.0
_BACKGROUND_PROBABILITY = 0.005
_EM_ITERATIONS = 200
_MIN_WEIGHT = 0.02

_MATCHES_TYPE = pa.struct(
    [("entries", pa.list_(pa.int32())), ("rates", pa.list_(pa.float64()))]
)


@dataclass(frozen=True)
class Lexicon:
    """Normalised patterns, their weights, and normalised exception phrases. Spaces mark word boundaries."""

    patterns: tuple[str, ...]
    weights: tuple[float, ...]
    exceptions: tuple[str, ...]

    @classmethod
    def of(
        cls, entries: Mapping[str, float], exceptions: Iterable[str] = ()
    ) -> "Lexicon":
        """Build a lexicon from raw words and phrases. An entry that ends in * matches any suffix."""
        normalized = {
            fold(entry)[: -1 if entry.endswith("*") else None]: weight
            for entry, weight in entries.items()
        }
        if any(
            not pattern.strip() or weight < 0 for pattern, weight in normalized.items()
        ):
            raise ValueError("Every entry needs a word and a weight of at least zero.")
        return cls(
            tuple(normalized), tuple(normalized.values()), tuple(map(fold, exceptions))
        )

    def rates(self, folded: str) -> dict[int, float]:
        """Return length-scaled match counts by pattern index for a normalised text, excluding exception phrases."""
        if not self.patterns:
            return {}
        matches = [
            (end - length, -end, index)
            for end, (length, index) in self._automaton.iter(folded)
        ]
        counts, exception_end = Counter(), -1
        # Sorting by start, then by descending end, puts an exception before every match it contains.
        for _, negated_end, index in sorted(matches):
            if index < 0:
                exception_end = max(exception_end, -negated_end)
            elif -negated_end > exception_end:
                counts[index] += 1
        scale = 1 + (folded.count(" ") - 1) / LENGTH_SCALE
        return {index: count / scale for index, count in counts.items()}

    def score(self, text: str) -> float:
        evidence = sum(
            self.weights[index] * rate for index, rate in self.rates(fold(text)).items()
        )
        return 1 - math.exp(-evidence)

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for index, pattern in enumerate(self.patterns):
            automaton.add_word(pattern, (len(pattern), index))
        for phrase in self.exceptions:
            automaton.add_word(phrase, (len(phrase), -1))
        automaton.make_automaton()
        return automaton


def english_lexicon() -> Lexicon:
    entries = {
        entry: weight
        for weight, terms in _ABUSIVE_TERMS_BY_WEIGHT.items()
        for entry in terms.split(", ")
    }
    return Lexicon.of(entries, _ALLOWED_PHRASES.split(", "))


def toxicity_score(spark: SparkSession, lexicon: Lexicon) -> Column:
    """Return a column that scores the toxicity of the full `text` from 0 to 1. Null and empty texts score 0."""
    return of_texts(spark, partial(_score_batch, lexicon), "double")


def drop_toxic_documents(
    documents: DataFrame, lexicon: Lexicon, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows that score below `threshold`, preserving all columns. A row's score depends only on its text."""
    return spread(documents).filter(
        toxicity_score(documents.sparkSession, lexicon) < threshold
    )


def fit_lexicon(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    base_lexicon: Lexicon | None = None,
    max_training_rows: int = MAX_TRAINING_ROWS,
    max_learnt_entries: int = MAX_LEARNT_ENTRIES,
) -> Lexicon:
    """Extend and reweight `base_lexicon` (English by default) using at most `max_training_rows` labelled documents.

    Up to `max_learnt_entries` words and stems that are much more frequent in toxic documents become candidates.
    All weights are then fitted jointly, so a word that only co-occurs with abusive terms gets no weight. Duplicate
    texts count once, and null ids and labels are ignored. Returns the base lexicon if there are no toxic examples.
    """
    spark = documents.sparkSession
    base_lexicon = base_lexicon or english_lexicon()
    sample = sample_labelled_documents(documents, labels, label_col, max_training_rows)
    normalized = sample.select(
        "label", of_texts(spark, _normalize_batch, "binary").alias("text")
    ).distinct()
    examples, counts = materialize_with_metrics(
        normalized, toxic=count_if("label"), clean=count_if(~col("label"))
    )
    if not counts["toxic"]:
        return base_lexicon

    patterns = _select_predictive_patterns(
        spread(examples), counts["toxic"], counts["clean"], max_learnt_entries
    )
    priors = dict.fromkeys(patterns, 0.0) | dict(
        zip(base_lexicon.patterns, base_lexicon.weights)
    )
    candidates = Lexicon(tuple(priors), tuple(priors.values()), base_lexicon.exceptions)
    matches = of_texts(
        spark,
        partial(_match_batch, candidates),
        "struct<entries: array<int>, rates: array<double>>",
    )
    matched = spread(examples).select(
        xxhash64("text").alias("draw"), "label", matches.alias("matches")
    )
    training_set = (
        matched.orderBy("draw", "label")
        .limit(max_training_rows)
        .select("label", "matches.*")
        .toArrow()
    )
    release(examples)

    weights = _fit_weights(training_set, np.array(candidates.weights))
    entries = {
        pattern: float(weight)
        for pattern, weight in zip(priors, weights)
        if weight >= _MIN_WEIGHT
    }
    return Lexicon(tuple(entries), tuple(entries.values()), base_lexicon.exceptions)


def _select_predictive_patterns(
    examples: DataFrame, n_toxic: int, n_clean: int, limit: int
) -> list[str]:
    partial_counts = map_segments(
        examples, _count_patterns, "pattern string, toxic long, clean long", 4 * 2**20
    )
    counts = partial_counts.groupBy("pattern").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    toxic_rate = col("toxic") / n_toxic
    clean_rate = col("clean") / max(n_clean, 1)
    predictive = counts.filter(
        (col("toxic") >= _MIN_TOXIC_DOCUMENTS) & (toxic_rate >= _MIN_LIFT * clean_rate)
    )
    top_patterns = predictive.orderBy(
        (toxic_rate - _MIN_LIFT * clean_rate).desc(), "pattern"
    ).limit(limit)
    pattern_counts = {
        row.pattern: (row.toxic, row.clean) for row in top_patterns.collect()
    }

    def is_redundant(pattern: str) -> bool:
        """Check whether a shorter candidate stem occurs in the same documents, which would double-count matches."""
        stems = {pattern[: length + 1] for length in _STEM_LENGTHS} - {pattern}
        return any(
            pattern_counts.get(stem) == pattern_counts[pattern] for stem in stems
        )

    return [pattern for pattern in pattern_counts if not is_redundant(pattern)]


def _count_patterns(examples: pa.RecordBatch) -> pa.RecordBatch:
    """Count the toxic and clean texts in a batch that contain each word and stem."""
    toxic, clean = Counter(), Counter()
    for label, text in zip(examples["label"].to_pylist(), examples["text"].to_pylist()):
        words = {f" {word} " for word in set(text.decode().split())}
        stems = {word[: length + 1] for length in _STEM_LENGTHS for word in words}
        (toxic if label else clean).update(words | stems)
    patterns = list(toxic.keys() | clean.keys())
    counts = [
        pa.array([counter.get(pattern, 0) for pattern in patterns], pa.int64())
        for counter in (toxic, clean)
    ]
    return pa.record_batch(
        [pa.array(patterns, pa.string()), *counts], ["pattern", "toxic", "clean"]
    )


def _fit_weights(examples: pa.Table, priors: np.ndarray) -> np.ndarray:
    """Fit the pattern weights that best predict the labels, regularised towards `priors`.

    Uses expectation-maximisation for a noisy-OR model: each iteration attributes every toxic document to
    its matches according to their current weights, then updates each weight from its expected count.
    """
    rows = pc.list_parent_indices(examples["entries"].combine_chunks()).to_numpy()
    entries, rates = (
        examples[name].combine_chunks().flatten().to_numpy()
        for name in ("entries", "rates")
    )
    linear_coef = np.bincount(entries, rates, len(priors)) - _REGULARIZATION * priors
    is_toxic = examples["label"].to_numpy()[rows]
    rows = rows[is_toxic]
    entries = entries[is_toxic]
    rates = rates[is_toxic]

    weights = priors + 0.5
    for _ in range(_EM_ITERATIONS):
        scores = -np.expm1(
            -_BACKGROUND_PROBABILITY - np.bincount(rows, weights[entries] * rates)
        )
        expected_counts = weights * np.bincount(
            entries, rates / scores[rows], len(priors)
        )
        weights = (
            np.sqrt(linear_coef**2 + 4 * _REGULARIZATION * expected_counts)
            - linear_coef
        ) / (2 * _REGULARIZATION)
    return weights


def _normalize_batch(texts: pa.Array) -> pa.Array:
    return pa.array(
        [fold(text.decode(errors="replace")).encode() for text in texts.to_pylist()],
        pa.binary(),
    )


def _match_batch(lexicon: Lexicon, folded: pa.Array) -> pa.Array:
    match_rates = (lexicon.rates(text.decode()) for text in folded.to_pylist())
    return pa.array(
        [(list(rates), list(rates.values())) for rates in match_rates], _MATCHES_TYPE
    )


def _score_batch(lexicon: Lexicon, texts: pa.Array) -> pa.Array:
    return pa.array(
        [lexicon.score(text.decode(errors="replace")) for text in texts.to_pylist()],
        pa.float64(),
    )
