"""Preparation of language-model training data: filtering, deduplication,
decontamination, redaction, extraction, formatting, packing and sharding.

``queries`` holds ready-made queries over a folder of tables; every other
module holds one operator that works on any DataFrame with the named columns.
"""
