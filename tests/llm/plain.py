"""Naive reference implementations of the operators, used to compute expected test results."""

import base64
import hashlib
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations
from math import floor, isfinite, log10

import tiktoken

from slotcast.llm.vocabulary import SPLIT_PATTERN


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowered_words(text):
    return split_words((text or "").encode().lower().decode())


def sha256(content):
    return hashlib.sha256(content).hexdigest()


def quantized(vector):
    if vector is None or not all(x is not None and isfinite(x) for x in vector):
        return None
    return [floor(64 * x) for x in vector]


def top_k(queries, vectors, k):
    """Return the top ``k`` matches for each query by dot product, excluding the query's own ID.

    ``queries`` and ``vectors`` both map IDs to integer vectors.
    """
    matches = []
    for query_id, query in queries.items():
        scores = [
            (-sum(a * b for a, b in zip(query, vector, strict=False)), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        ]
        ranked = enumerate(sorted(scores)[:k], 1)
        matches += [
            (query_id, rank, vec_id, -score) for rank, (score, vec_id) in ranked
        ]
    return sorted(matches)


def build_tokenizer(vocabulary):
    return tiktoken.Encoding(
        "plain",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    ).encode_ordinary


def compute_word_scores(texts, training_texts):
    """Return the total, known and training token counts and the log10 probability for each text."""
    counts = Counter(
        token for text in training_texts for token in [*lowered_words(text), None]
    )
    total = counts.total()
    scores = []
    for text in texts:
        frequencies = [counts[token] for token in [*lowered_words(text), None]]
        score = sum(
            log10((c + 0.1) / (total + 0.1 * (len(counts) + 1))) for c in frequencies
        )
        scores.append((len(frequencies), sum(c > 0 for c in frequencies), total, score))
    return scores


def compute_source_targets(
    sizes, weights=(3, 1, 2), budget=Fraction(3, 2), max_epochs=2
):
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    source_weights = {name: weights[i % len(weights)] for i, name in enumerate(names)}
    targets, remaining = {}, budget * sum(sizes.values())
    while names:
        shares = {
            name: remaining
            * source_weights[name]
            / sum(source_weights[n] for n in names)
            for name in names
        }
        capped = {
            n: max_epochs * sizes[n] for n in names if shares[n] > max_epochs * sizes[n]
        }
        targets |= capped or shares
        remaining -= sum(capped.values())
        names = [name for name in names if name not in targets]
    return {name: float(target) for name, target in targets.items()}


def build_expected_archive(pages):
    """Return the expected archive records for ``pages``, a mapping from page ID to HTML."""
    payloads = {page_id: (html or "").encode() for page_id, html in pages.items()}
    response_ids = {payload: page_id for page_id, payload in sorted(payloads.items())}
    rows = []
    for page_id, payload in sorted(payloads.items()):
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_ref = (
            ("response", None)
            if response_ids[payload] == page_id
            else ("revisit", response_ids[payload])
        )
        rows.append((page_id, len(payload), digest, *type_and_ref))
    return rows


def text_statistics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, gram in enumerate(trigrams)
        if counts[gram] > 1
        for offset in range(3)
    }
    num_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def find_repeated_spans(docs, min_bytes=50):
    """Return the repeated spans and the bytes left after removing them, per ``(doc_id, text)``."""
    docs = [
        (float("inf") if i is None else i, (text or "").encode()) for i, text in docs
    ]
    first_doc_ids = {}
    for doc_id, text in sorted(docs):
        for start in range(len(text) - min_bytes + 1):
            first_doc_ids.setdefault(text[start : start + min_bytes], doc_id)
    results = []
    for doc_id, text in docs:
        mask = bytearray(len(text))
        for start in range(len(text) - min_bytes + 1):
            if first_doc_ids[text[start : start + min_bytes]] < doc_id:
                mask[start : start + min_bytes] = b"\1" * min_bytes
        remaining = b"".join(
            text[slice(*gap.span())] for gap in re.finditer(b"\0+", mask)
        )
        results.append(([span.span() for span in re.finditer(b"\1+", mask)], remaining))
    return results


def shingles(text, width=5):
    words = lowered_words(text)
    starts = range(max(len(words) - width, 0) + 1) if words else []
    return {tuple(words[start : start + width]) for start in starts}


def links(docs, width=5, threshold=Fraction(3, 4)):
    """Return the shingle count, connected component ID and degree of each ``(doc_id, text)``.

    Two documents are linked if their shingle sets have a Jaccard similarity >= ``threshold``.
    """
    shingle_sets = [shingles(text, width) for _, text in docs]
    neighbors = defaultdict(set)
    for a, b in combinations(range(len(docs)), 2):
        min_size, max_size = sorted((len(shingle_sets[a]), len(shingle_sets[b])))
        if (
            min_size
            and min_size * threshold.denominator >= max_size * threshold.numerator
        ):
            overlap = len(shingle_sets[a] & shingle_sets[b])
            if (
                overlap * threshold.denominator
                >= (min_size + max_size - overlap) * threshold.numerator
            ):
                neighbors[a].add(b)
                neighbors[b].add(a)
    results = []
    for index, shingle_set in enumerate(shingle_sets):
        visited, frontier = set(), {index}
        while frontier:
            visited |= frontier
            frontier = set().union(*(neighbors[node] for node in frontier)) - visited
        ids = [docs[node][0] for node in visited if docs[node][0] is not None]
        results.append(
            (len(shingle_set), min(ids, default=None), len(neighbors[index]))
        )
    return results
