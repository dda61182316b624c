"""Operators that prepare text collections for training language models.

Each module holds one operator on DataFrames and, where it needs no made-up
rows, a ``(spark, tables_dir)`` function that applies it to a whole table:

- ``toxicity``: clause scores from a weighted finite-state grammar.
- ``personal_data``: identifiers, also disguised ones, with source offsets.
- ``chat``: conversations as token-budgeted training windows.
- ``decontaminate``: benchmark passages found in documents.
- ``mixing``: sources sampled to target shares.
- ``fingerprints``: mergeable bottom-k sketches of word shingles.
- ``class_ngrams``: class-based bigram language model.
- ``jaccard_join``: near-duplicate classes by a chosen-path similarity join.
- ``credentials``: secrets and the parts of a credential that belong together.
- ``quality``: ordinal regression on graded ratings.
- ``ranked_search``: the best documents for each of many query texts.
- ``token_links``: how the tokens of two tokenizers meet.
- ``exact_index``: exact duplicates by an extendible-hash index.
"""
