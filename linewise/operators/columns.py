"""Computing an expensive column once per row.

Catalyst pushes a filter below the projection that defines its columns and
substitutes their definitions, so a filter on a value derived from a parsed
line would re-run the parse once per reference. A column produced by a
generator is a real input to later operators instead: filters stay above it
and read the value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_computed_once(df: DataFrame, **columns: Column) -> DataFrame:
    """``df`` plus the given columns, each evaluated once per row (a one-row ``inline``)."""
    packed = F.struct(*[c.alias(name) for name, c in columns.items()])
    return df.select("*", F.inline(F.array(packed)))
