"""Operators that prepare text corpora for training language models.

Each module implements one operator as Spark jobs. ``kernels`` contains the array code that their
tasks run on bounded-size batches, and ``queries`` applies the operators to a folder of tables.
Nothing outside this package depends on it.

Unless an operator documents otherwise, documents have an integer ``doc_id`` and a ``text``, and:

- null text is treated as an empty string, and texts are always processed in full;
- each input row, including duplicates, produces one output row, and empty input gives empty output;
- extra columns are passed through, unless overwritten by a result column of the same name.
"""
