"""Keep expensive derived columns computed once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pin_columns(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pass `cols` through a one-row generator.

    Catalyst pushes a filter below the projection that computes the columns
    it reads, copying their expressions into the filter; for a parser (JSON,
    quoted CSV) that means parsing every row twice, and the filter can even
    land before a repartition meant to spread the parsing.  A filter cannot
    move below a generator that produces its columns, so after this step the
    columns are evaluated once, where they are defined."""
    keep = [c for c in df.columns if c not in cols]
    return df.select(*keep, F.inline(F.array(F.struct(*[F.col(c) for c in cols]))))
