"""Helpers for whole tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.expressions import col, local_wall_clock


def coerce_date_columns(df: DataFrame, keywords: Sequence[str] = ("date", "month"), case_sensitive: bool = False) -> DataFrame:
    """Parse text columns whose name contains a keyword; a column with any value
    that does not parse stays text. One aggregate pass checks every candidate."""
    def hit(name: str) -> bool:
        n = name if case_sensitive else name.lower()
        return any((k if case_sensitive else k.lower()) in n for k in keywords)

    cands = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType) and hit(f.name)]
    if not cands:
        return df
    fails = df.agg(*[F.count_if(col(c).isNotNull() & local_wall_clock(col(c)).isNull()).alias(c) for c in cands]).collect()[0]
    clean = {c for c in cands if fails[c] == 0}
    return df.select(*[local_wall_clock(col(c)).alias(c) if c in clean else col(c) for c in df.columns])
