import re
from collections import Counter
from random import Random

from slotcast.llm.quality import (
    STATISTIC_COLUMNS,
    QualityRules,
    check_quality,
    remove_boilerplate,
)
from slotcast.llm.queries import quality_verdicts
from tests.llm import plain
from tests.llm.rows import EDGE_CASE_ROWS, documents, in_order, prose, uses_python_udf


def test_statistics_and_quality_flags_on_edge_case_and_random_texts(spark):
    random = Random(1)
    fragments = [
        "a",
        "b",
        "A",
        "😀#",
        "<|>",
        "\xa0",
        " ",
        " ",
        " ",
        "\n",
        "\n",
        "\r",
        "\v",
    ]
    rows = EDGE_CASE_ROWS + [
        (n, "".join(random.choices(fragments, k=n))) for n in range(10, 400)
    ]
    checked_df = check_quality(
        documents(spark, rows, source=[None] * len(rows), kept=[""] * len(rows))
    )
    assert not uses_python_udf(checked_df)
    for row, (_, text) in zip(in_order(checked_df), rows, strict=True):
        assert tuple(row[name] for name in STATISTIC_COLUMNS) == plain.text_statistics(
            text
        )
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert row.kept == (not row.base_failed and not row.depleted)
    assert check_quality(documents(spark, [], source=[])).isEmpty()


def test_line_frequency_counts_distinct_documents_per_host(spark, at_scale):
    footer = prose(0, 70)
    texts = [
        f"Page {n} of 9\n\n{prose(n, n_words)}\n{footer}"
        for n, n_words in ((1, 200), (20, 60), (3, 200))
    ]
    texts[2] = texts[2].replace("Page", "- PAGE:")
    # On the other host, the footer appears in only two distinct documents; repeats do not count.
    other_host_rows = [(4, f"{footer}\n{footer}\n{prose(4, 300)}")] * 3 + [(5, footer)]
    docs = documents(
        spark, [*enumerate(texts), *other_host_rows], source=[None] * 3 + [""] * 4
    )
    rows = in_order(check_quality(docs))
    assert [row.clean_text for row in rows[:3]] == [
        f"\n{prose(*prose_args)}" for prose_args in ((1, 200), (20, 60), (3, 200))
    ]
    assert [row.n_removed_lines for row in rows] == [2, 2, 2, 0, 0, 0, 0]
    assert [row.kept for row in rows] == [True, False, True, True, True, True, True]
    assert all(row.clean_text == row.text for row in rows[3:])


def test_boilerplate_threshold_scales_with_host_size_up_to_cap(spark):
    host_sizes = {"small": 20, "large": 100, "huge": 400}
    rows = [
        (n, "four\n" * (n < 4) + "eleven\n" * (n < 11))
        for size in host_sizes.values()
        for n in range(size)
    ]
    docs = documents(
        spark,
        rows,
        site=[host for host, size in host_sizes.items() for _ in range(size)],
    )
    cleaned_df = remove_boilerplate(
        docs, QualityRules(max_host_share=0.1, max_documents=10), host="site"
    )
    assert [row.clean_text for row in in_order(cleaned_df) if row.doc_id == 0] == [
        "",
        "four\n",
        "four\n",
    ]


def test_sample_table_matches_brute_force(spark, sample_source, sample_documents):
    def get_line_keys(doc):
        normalized = (
            re.sub(r"\d+", "0", re.sub(r"[\W_]", "", line).lower())
            for line in doc.text.split("\n")
        )
        return [(doc.source, line) for line in normalized]

    doc_frequency = Counter(
        key for doc in sample_documents for key in set(get_line_keys(doc)) if key[1]
    )
    for row, doc in zip(
        sorted(quality_verdicts(spark, sample_source).collect()),
        sample_documents,
        strict=True,
    ):
        removed_lines = [
            line
            for line, key in zip(doc.text.split("\n"), get_line_keys(doc), strict=True)
            if doc_frequency[key] > 2
        ]
        n_remaining_words = row.n_words - len(
            plain.split_words("\n".join(removed_lines))
        )
        assert row[1:6] == plain.text_statistics(
            doc.text
        ) and row.n_removed_lines == len(removed_lines)
        assert row.depleted == (
            bool(removed_lines) and n_remaining_words < max(50, row.n_words / 2)
        )
