"""Completeness checks of numbered sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tablekit.operators.aggregate import missing_sequence_number


def missing_number_per_key(sequences: DataFrame, key: str, value: str,
                           name: str = "missing") -> DataFrame:
    """For each key whose distinct values are 0..n with one value absent, that value
    (``n`` when 0..n-1 are all present). One partial and one final aggregate."""
    return missing_sequence_number(sequences, key, value, name)
