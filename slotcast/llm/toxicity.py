"""Toxicity scoring with a weighted lexicon, using Aho-Corasick matching on normalized text.

A text's log odds are a bias plus the weights of its matches, divided by a factor that grows with
the square root of its length. Matches inside an exception phrase are ignored. Labelled documents
can be used to add entries in any language and fit the weights. Scoring needs no shuffle.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, replace

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotcast.llm.frames import (
    SLICE_BYTES,
    AnnotatedFrame,
    map_texts,
    text_bytes,
    workspace,
)
from slotcast.llm.kernels import arrays
from slotcast.llm.kernels.adam import Adam
from slotcast.llm.kernels.folding import normalize_words
from slotcast.llm.kernels.memory import releases_memory
from slotcast.operators.staging import materialize

THRESHOLD = 0.7
MAX_EXAMPLES = 100_000
MAX_ENTRIES = 5_000

# Common English insults, and harmless phrases that contain one.
INSULTS = (
    "asshole* bastard* bitch* clown cretin* disgusting dumb dumbass* fool halfwit* idiot* "
    "imbecile* jerk loser* moron* pathetic scum scumbag* stupid* trash vermin worthless"
).split()
HARMLESS_PHRASES = (
    "circus clown",
    "class clown",
    "clown fish",
    "dumb luck",
    "dumb terminal",
    "fool proof",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "pathetic fallacy",
    "pond scum",
    "soap scum",
    "take out the trash",
    "trash bag",
    "trash bin",
    "trash can",
)

_TYPICAL_WORD_COUNT = 100
_STEM_LENGTHS = range(4, 11)
_MIN_EVIDENCE = 9.0
_MIN_PRECISION = 0.5
_PRIOR_STRENGTH = 0.02
_SPARSITY = 0.05
_STEPS, _LEARNING_RATE = 400, 0.2


@dataclass(frozen=True)
class Lexicon:
    """Weighted words or phrases, normalized before matching. A trailing ``*`` marks a stem."""

    weights: Mapping[str, float]
    exceptions: tuple[str, ...] = ()
    bias: float = -4.0


ENGLISH_LEXICON = Lexicon(dict.fromkeys(INSULTS, 4.0), HARMLESS_PHRASES)


def score_toxicity(
    docs: DataFrame, lexicon: Lexicon = ENGLISH_LEXICON, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score`` (0 to 1), ``predicted`` (1 at or above the threshold) and ``matches``.

    The score depends only on the text. A text without matches, including a null or empty one, is
    scored on the bias alone.
    """
    scored = _annotate_scores(docs, lexicon)
    predicted = (scored["score"] >= threshold).cast("int")
    return scored.with_columns("score", predicted=predicted, matches=scored["matches"])


def drop_toxic(
    docs: DataFrame, lexicon: Lexicon = ENGLISH_LEXICON, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below the threshold, unchanged."""
    scored = _annotate_scores(docs, lexicon)
    return scored.where(scored["score"] < threshold)


def fit_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    prior: Lexicon = ENGLISH_LEXICON,
    max_examples: int = MAX_EXAMPLES,
    max_entries: int = MAX_ENTRIES,
) -> Lexicon:
    """Extend and reweight ``prior`` using ``labels``, which has ``doc_id`` and ``toxic`` (0 or 1).

    At most ``max_examples`` labelled documents are sampled by hash. Up to ``max_entries`` words
    and stems that are significantly more common in toxic documents are added as entries, and all
    weights are fitted by logistic regression. Null labels are ignored; an id with several labels
    or texts uses the maximum. Returns the prior unless the sample contains both classes.
    """
    with workspace(docs.sparkSession):
        examples = _sample_examples(docs, labels, max_examples)
        if examples.select("toxic").distinct().count() < 2:
            return prior
        prior_patterns = {_to_search_pattern(entry) for entry in prior.weights}
        new_entries = [
            entry
            for entry in _select_toxic_terms(examples, max_entries)
            if _to_search_pattern(entry) not in prior_patterns
        ]
        lexicon = replace(
            prior, weights={**prior.weights, **dict.fromkeys(new_entries, 0.0)}
        )
        features = (
            _annotate_scores(examples, lexicon)
            .with_columns("matches", "scale")
            .drop("text")
        )
        return _fit_weights(lexicon, features.toArrow().sort_by("doc_id"))


def _to_search_pattern(entry: str) -> str:
    """Convert an entry to a search pattern for space-delimited, space-padded text."""
    return f" {' '.join(normalize_words(entry))}{'' if entry.endswith('*') else ' '}"


class _LexiconMatcher:
    """Match all entries and exceptions with one automaton. Exception patterns map to ``None``."""

    def __init__(self, lexicon: Lexicon):
        self._automaton = ahocorasick.Automaton()
        patterns = {_to_search_pattern(entry): entry for entry in lexicon.weights}
        patterns |= dict.fromkeys(map(_to_search_pattern, lexicon.exceptions))
        for pattern, entry in patterns.items():
            if pattern.strip():
                self._automaton.add_word(pattern, (len(pattern), entry))
        self._automaton.make_automaton()

    def count(self, words: list[str]) -> Counter:
        text = f" {' '.join(words)} "
        matches = list(self._automaton.iter(text)) if len(self._automaton) else []
        exception_positions = {
            position
            for end, (length, entry) in matches
            if entry is None
            for position in range(end - length + 1, end)
        }
        return Counter(
            entry
            for end, (length, entry) in matches
            if entry is not None
            and not {end - length + 1, end - 1} <= exception_positions
        )


def _normalize_texts(texts: pa.Array) -> Iterator[list[str]]:
    return (
        normalize_words(text.decode(errors="replace"))
        for text in arrays.to_object_list(texts)
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _annotate_scores(docs: DataFrame, lexicon: Lexicon) -> AnnotatedFrame:
    def score_slices(slices: Iterator[pa.Array]) -> Iterator[dict]:
        matcher = _LexiconMatcher(lexicon)
        for texts in slices:
            text_stats = [
                (matcher.count(words), len(words)) for words in _normalize_texts(texts)
            ]
            matches, lengths = zip(*text_stats, strict=True)
            weighted_sums = [
                sum(lexicon.weights[entry] * n for entry, n in counts.items())
                for counts in matches
            ]
            scales = (1 + np.array(lengths) / _TYPICAL_WORD_COUNT) ** -0.5
            yield {
                "score": _sigmoid(lexicon.bias + scales * weighted_sums),
                "scale": scales,
                "matches": pa.array(
                    map(dict, matches), pa.map_(pa.string(), pa.int64())
                ),
            }

    return map_texts(
        docs, score_slices, "score: double, scale: double, matches: map<string, long>"
    )


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    sampled_labels = (
        labels.where(F.col("toxic").isNotNull())
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("int") > 0).alias("toxic"))
        .join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    texts = docs.select("doc_id", text_bytes().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return materialize(
        texts.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
    )


def _select_toxic_terms(examples: DataFrame, max_entries: int) -> list[str]:
    """Select words and stems overrepresented in toxic examples, using a likelihood-ratio test."""

    @releases_memory
    def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in arrays.slice_by_bytes(batch["text"], 4 * SLICE_BYTES):
                counts_by_label = {False: Counter(), True: Counter()}
                labels = batch["toxic"][row_slice].to_pylist()
                for words, toxic in zip(
                    _normalize_texts(batch["text"][row_slice]), labels, strict=True
                ):
                    counts_by_label[toxic].update(set(words))
                for toxic, counts in counts_by_label.items():
                    doc_freq = np.fromiter(counts.values(), np.int64)
                    words = pa.array(list(counts), pa.string())
                    yield pa.record_batch(
                        {"entry": words, "seen": doc_freq, "toxic": doc_freq * toxic}
                    )

    sum_exprs = F.sum("seen").alias("seen"), F.sum("toxic").alias("toxic")
    partial_counts = examples.mapInArrow(
        count_words, "entry string, seen long, toxic long"
    )
    word_counts = materialize(partial_counts.groupBy("entry").agg(*sum_exprs))
    base_rate = word_counts.agg(F.try_divide(F.sum("toxic"), F.sum("seen"))).first()[0]
    if base_rate in (None, 0, 1):
        return []

    word = F.col("entry")
    total_count = F.col("seen")
    toxic_count = F.col("toxic")
    stems = [
        F.when(F.length(word) >= n, F.concat(word.substr(1, n), F.lit("*")))
        for n in _STEM_LENGTHS
    ]
    stems = (
        word_counts.withColumn("entry", F.explode(F.array(*stems)))
        .dropna()
        .groupBy("entry")
        .agg(*sum_exprs)
    )

    def llr_term(count: Column, expected_rate: float) -> Column:
        return F.when(
            count > 0, count * F.log(count / total_count / expected_rate)
        ).otherwise(0)

    llr = llr_term(toxic_count, base_rate) + llr_term(
        total_count - toxic_count, 1 - base_rate
    )
    significant_terms = word_counts.unionByName(stems).where(
        (llr >= _MIN_EVIDENCE)
        & (toxic_count > total_count * max(base_rate, _MIN_PRECISION))
    )
    top_terms = significant_terms.orderBy(llr.desc(), "entry").limit(max_entries)
    return [row.entry for row in top_terms.collect()]


def _fit_weights(lexicon: Lexicon, features: pa.Table) -> Lexicon:
    """Fit non-negative entry weights by logistic regression, regularized towards the prior."""
    entries = list(lexicon.weights)
    prior = np.array([*lexicon.weights.values(), lexicon.bias])
    matches = arrays.combine_chunks(features["matches"])
    labels = features["toxic"].to_numpy()
    rows = arrays.offsets_to_row_indices(matches.offsets.to_numpy())
    entry_to_index = {entry: i for i, entry in enumerate(entries)}
    columns = np.array(
        [entry_to_index[entry] for entry in arrays.to_object_list(matches.keys)],
        np.int64,
    )
    values = matches.items.to_numpy() * features["scale"].to_numpy()[rows]

    weights = prior.copy()
    optimizer = Adam([weights])
    for step in range(_STEPS):
        weighted_sums = np.bincount(rows, values * weights[columns], len(labels))
        errors = _sigmoid(weights[-1] + weighted_sums) - labels
        gradient = np.append(
            np.bincount(columns, values * errors[rows], len(entries)), errors.sum()
        )
        gradient += _PRIOR_STRENGTH * (weights - prior) + _SPARSITY * (prior == 0)
        optimizer.step([gradient], _LEARNING_RATE * (1 - step / _STEPS))
        weights[:-1] = weights[:-1].clip(min=0)
    if weights[-1] < lexicon.bias < 0:
        # Scale up entries that match no example, so the lower bias does not weaken their effect.
        weights[np.setdiff1d(np.arange(len(entries)), columns)] *= (
            weights[-1] / lexicon.bias
        )
    positive_weights = {
        entry: float(w) for entry, w in zip(entries, weights[:-1], strict=True) if w > 0
    }
    return replace(lexicon, weights=positive_weights, bias=float(weights[-1]))
