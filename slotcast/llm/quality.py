"""Quality rules within and across documents, in DataFrame functions only.

Within a document, words and lines are counted by array expressions, so no word is ever shuffled.
Across documents, a line that too many documents of one host carry is boilerplate. Such lines are
removed, and a document that has little else is rejected. Only hashes of lines are shuffled for it.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotcast.llm.frames import (
    WORD_PATTERN,
    annotate,
    document_key,
    join_results,
    text_or_empty,
    workspace,
)
from slotcast.operators.staging import materialize

SYMBOL_PATTERN = "[#*$%&|<>]"
STATISTIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


@dataclass(frozen=True)
class QualityRules:
    """A document needs ``min_words``, with at most ``max_repeat_share`` in repeated word triples.

    A line is boilerplate if more than ``max_host_share`` of its host's documents have it. It never
    is with up to ``free_documents`` of them, and always with more than ``max_documents``. A
    document is depleted if removing it takes over ``max_removed_share`` of the words or leaves too
    few.
    """

    min_words: int = 50
    max_repeat_share: float = 0.5
    max_host_share: float = 0.01
    free_documents: int = 2
    max_documents: int = 100
    max_removed_share: float = 0.5


WEB_TEXT_RULES = QualityRules()


def check_quality(
    docs: DataFrame, rules: QualityRules = WEB_TEXT_RULES, host: str = "source"
) -> DataFrame:
    """Add the columns of :func:`text_statistics` and :func:`remove_boilerplate`, and the verdicts.

    ``base_failed`` marks texts that are too short or repetitive, which includes null and empty
    ones. A document is ``kept`` if it is neither that nor depleted.
    """
    words = F.col("n_words")
    failed = (words < rules.min_words) | (
        F.col("n_repeat_words") > words * rules.max_repeat_share
    )
    removals = _find_boilerplate(docs, rules, host)
    cleaned = _remove_lines(add_text_statistics(docs), removals, rules, host)
    return cleaned.withColumns(
        {"base_failed": failed, "kept": ~failed & ~F.col("depleted")}
    )


def add_text_statistics(docs: DataFrame) -> DataFrame:
    """Add five counts, all 0 for a null text. Words are split at ASCII white space.

    They are the words, the code points in them, the ``SYMBOL`` characters, the lines with a word
    that equal an earlier line, and the words inside any three-word window that occurs twice or
    more.
    """
    text = text_or_empty()
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def counts(words: Column) -> Column:
        values = (
            F.size(words),
            F.length(F.concat_ws("", words)),
            F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            _evaluate_once(
                lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))
            ),
            _count_repeated_words(words),
        )
        return F.struct(
            *(
                v.cast("long").alias(n)
                for n, v in zip(STATISTIC_COLUMNS, values, strict=True)
            )
        )

    statistics = _evaluate_once(
        F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0), counts
    )
    # Out of a generator, the struct is computed once however its fields are filtered or used.
    return annotate(docs, F.explode_outer(F.array(statistics))).with_columns(
        *STATISTIC_COLUMNS
    )


def remove_boilerplate(
    docs: DataFrame, rules: QualityRules = WEB_TEXT_RULES, host: str = "source"
) -> DataFrame:
    """Add ``clean_text`` without the boilerplate lines, ``n_removed_lines`` and ``depleted``.

    Lines are compared by their letters in lower case, with any number standing for any other. A
    line without letters and digits always stays. A null host is a host like any other, and rows
    equal in id, text and host count as one document. The clean text of a null text is empty.
    """
    return _remove_lines(docs, _find_boilerplate(docs, rules, host), rules, host)


def _key(host: str) -> Column:
    return document_key(F.xxhash64(F.col(host).isNull(), F.col(host)).alias("host"))


def _find_boilerplate(docs: DataFrame, rules: QualityRules, host: str) -> DataFrame:
    with workspace(docs.sparkSession) as keep:
        return keep(
            _compute_line_removals(_compute_line_stats(docs, _key(host)), rules)
        )


def _remove_lines(
    docs: DataFrame, removals: DataFrame, rules: QualityRules, host: str
) -> DataFrame:
    found = join_results(docs, _key(host), removals)

    def remaining(lines: Column) -> Column:
        numbers = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), found["numbers"]
        )
        return F.array_join(F.transform(numbers, lambda number: lines[number]), "\n")

    touched = found["numbers"].isNotNull()
    removed = found["removed"]
    words = found["total"]
    depleted = (removed > words * rules.max_removed_share) | (
        words - removed < rules.min_words
    )
    shortened = _evaluate_once(F.split(text_or_empty(), "\n"), remaining)
    return found.with_columns(
        clean_text=F.when(touched, shortened).otherwise(text_or_empty()),
        n_removed_lines=F.when(touched, F.size(found["numbers"]))
        .otherwise(0)
        .cast("long"),
        depleted=touched & depleted,
    )


def _evaluate_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """Compute ``value`` once per row, even if ``use`` reads it for every element of an array."""
    return F.transform(F.array(value), lambda bound: use(bound))[0]


def _count_repeated_words(words: Column) -> Column:
    """Sorting the windows puts equal ones side by side, in n log n steps for any text."""

    def window(first: Column, at: Column) -> Column:
        text = F.concat_ws(" ", first, words[at + 1], words[at + 2])
        return F.struct(text.alias("text"), at.alias("at"))

    def covered(windows: Column) -> Column:
        def has_twin(this: Column, place: Column) -> Column:
            previous = F.get(windows, place - 1)
            following = F.get(windows, place + 1)
            return (this["text"] == previous["text"]) | (
                this["text"] == following["text"]
            )

        repeated = F.filter(windows, has_twin)
        positions = F.transform(
            repeated, lambda w: F.array(w["at"], w["at"] + 1, w["at"] + 2)
        )
        return F.size(F.array_distinct(F.flatten(positions)))

    firsts = F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0)))
    return _evaluate_once(F.sort_array(F.transform(firsts, window)), covered)


def _compute_line_stats(docs: DataFrame, key: Column) -> DataFrame:
    """One stored row per distinct document, with each line's words and hash, or null for none."""

    def describe(line: Column) -> Column:
        letters = F.lower(F.regexp_replace(line, r"[^\p{L}\p{M}\p{N}]+", ""))
        normalised = F.regexp_replace(letters, r"\p{N}+", "0")
        hashed = _evaluate_once(
            normalised, lambda text: F.when(text != "", F.xxhash64(text))
        )
        return F.struct(
            hashed.alias("line"),
            F.regexp_count(line, F.lit(WORD_PATTERN)).alias("words"),
        )

    lines = F.transform(F.split(text_or_empty(), "\n"), describe)
    return materialize(
        docs.select(key.alias("key"), lines.alias("lines")).dropDuplicates(["key"])
    )


def _compute_line_removals(documents: DataFrame, rules: QualityRules) -> DataFrame:
    """Per document with boilerplate: its line ``numbers``, and words ``removed`` and in total."""
    carried = F.explode(F.array_distinct(F.array_compact("lines.line")))
    spread = (
        documents.select("key.host", carried.alias("line"))
        .groupBy("host", "line")
        .agg(F.count("*").alias("carriers"))
        .where(F.col("carriers") > rules.free_documents)
    )
    limit = F.least(F.count("*") * rules.max_host_share, F.lit(rules.max_documents))
    limits = documents.groupBy("key.host").agg(limit.alias("limit"))
    boilerplate = (
        materialize(spread)
        .join(materialize(limits), "host")
        .where(F.col("carriers") > F.col("limit"))
    )

    total = F.aggregate(
        "lines.words", F.lit(0).cast("long"), lambda total, n: total + n
    )
    lines = (
        documents.withColumn("total", total)
        .select(
            "key", "key.host", "total", F.posexplode("lines").alias("number", "own")
        )
        .select("*", "own.*")
    )
    return (
        lines.join(materialize(boilerplate.select("host", "line")), ["host", "line"])
        .groupBy("key")
        .agg(
            F.collect_list("number").alias("numbers"),
            F.sum("words").alias("removed"),
            F.max("total").alias("total"),
        )
    )
