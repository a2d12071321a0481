"""Preparation of text corpora for training language models.

Each module holds one operator with its own general interface: credential
search, sharding, token files, near-duplicate grouping, line-frequency rules,
chat formatting, a quality classifier, word-piece counts, benchmark
decontamination, byte-pair encoding, web archives, a manifest with proofs and
collapsing of periodic text. ``jobs`` applies them to the tables of a corpus folder.
"""
