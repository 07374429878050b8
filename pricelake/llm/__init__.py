"""Corpus preparation for LLM training: scanning, scoring, deduplication, mixing and packing.

Operators read only the columns they specify, so other columns can have any name. Null text is
treated as empty. Scoring and packing operators process each row independently. Operators that
return results by id deduplicate as in ``corpus.deduplicate_by_id``.
"""
