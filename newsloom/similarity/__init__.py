"""Similarity joins over embeddings and headlines.

Inputs are DataFrames with a unique string ``id`` and any of these columns:

- ``vector``: an embedding, as floats or encoded by `newsloom.functions.vectors.packed`; may be null or invalid;
- ``title``: the headline, normalized by `newsloom.functions.text.pad_words_for_trigrams`;
- ``at``: a timestamp in microseconds, for rules with a time window;
- ``group``: a blocking key; rows are compared only within the same group;
- ``cells``: an array of numeric cell ids; rows are compared only if they share at least one.
"""
