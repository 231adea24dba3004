"""Ranking metrics as column expressions over per-user arrays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ndcg_of_arrays(recommended: Column | str, relevant: Column | str, k: int) -> Column:
    """Binary-relevance NDCG@k of one ordered ``recommended`` array against an
    unordered ``relevant`` array (distinct items); 0 when nothing is relevant."""
    rec = F.col(recommended) if isinstance(recommended, str) else recommended
    rel = F.array_distinct(F.col(relevant) if isinstance(relevant, str) else relevant)
    top = F.slice(rec, 1, k)
    dcg = F.aggregate(
        F.transform(top, lambda item, i: F.when(F.array_contains(rel, item), F.lit(1.0) / F.log2(i + F.lit(2))).otherwise(F.lit(0.0))),
        F.lit(0.0),
        lambda acc, x: acc + x,
    )
    m = F.least(F.size(rel), F.lit(k))
    idcg = F.aggregate(
        F.sequence(F.lit(1), F.greatest(m, F.lit(1))),
        F.lit(0.0),
        lambda acc, p: acc + F.lit(1.0) / F.log2(p + F.lit(1)),
    )
    return F.when(m > 0, dcg / idcg).otherwise(F.lit(0.0))
