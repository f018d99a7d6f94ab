"""Helpers for array columns."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def last_occurrence_indices(names: Column) -> Column:
    """Return the index of the last occurrence of each element of ``array_distinct(names)``."""
    return F.transform(
        F.array_distinct(names),
        lambda name: (F.size(names) - F.array_position(F.reverse(names), name)).cast(
            "int"
        ),
    )


def squared_distance(left: Column, right: Column) -> Column:
    """Return the squared Euclidean distance between two arrays of doubles."""
    squared_diffs = F.zip_with(left, right, lambda a, b: (a - b) * (a - b))
    return F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)


def array_literal(values: Sequence, data_type: str) -> Column:
    """Convert a nested list, such as model parameters, to a single literal of the given type."""
    return F.from_json(F.lit(json.dumps(values)), data_type)
