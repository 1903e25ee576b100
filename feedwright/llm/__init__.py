"""Text corpus preparation for language model training: filtering, deduplication, data mixing and tokenization.

Operators take a DataFrame and the names of their input columns. Other columns pass through unchanged,
except that an output column overwrites an input column of the same name. Duplicate rows are preserved, and an
empty DataFrame produces an empty result.
"""
