"""Categories with very many values as one number each: how often the label is true among rows of that value."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cauce.session import publish


class RateEncoder:
    """Log odds of the label for each value, drawn towards those of all rows by ``weight`` rows.

    Counts are kept for each fold of the training rows.  A training row is
    encoded from the other folds only, so that it never sees its own label; new
    rows are encoded from all folds.  Values stay in tables, however many there
    are, and values never seen get the odds of all rows.
    """

    def __init__(self, columns: Sequence[str], label: str, fold: str, weight: float = 20.0):
        self.columns, self.label, self.fold, self.weight = list(columns), label, fold, weight

    def fit(self, train: DataFrame, folder: str) -> RateEncoder:
        """Count ``train`` and keep the counts as tables in ``folder``."""
        counts = [F.count(F.lit(1)).alias("n"), F.sum(self.label).alias("yes")]
        self.overall = publish(train.groupBy(F.col(self.fold).alias("fold")).agg(*counts), "overall", f"{folder}/overall")
        self.counts = {c: publish(train.groupBy(F.col(c).alias("value"), F.col(self.fold).alias("fold")).agg(*counts), c, f"{folder}/{c}")
                       for c in self.columns}
        return self

    def _rates(self, counts: DataFrame, own: bool) -> DataFrame:
        """Log odds for each value and, with ``own``, for each fold as seen from the others."""
        value = [c for c in counts.columns if c == "value"]
        total = counts.groupBy(*value).agg(F.sum("n").alias("n"), F.sum("yes").alias("yes"))
        if not own:
            return total
        mine = counts.select(*value, "fold", F.col("n").alias("_n"), F.col("yes").alias("_yes"))
        same = mine["value"].eqNullSafe(total["value"]) if value else F.lit(True)
        joined = mine.join(total, same).drop(*[total[c] for c in value])
        return joined.select(*value, "fold", (F.col("n") - F.col("_n")).alias("n"), (F.col("yes") - F.col("_yes")).alias("yes"))

    def transform(self, rows: DataFrame, training: bool = False) -> DataFrame:
        """Add ``<column>_rate`` for each column; ``training`` rows are those that were counted."""
        base = self._rates(self.overall, training).withColumn("_base", (F.col("yes") + 1) / (F.col("n") + 2)).drop("n", "yes")
        out = rows.join(F.broadcast(base).withColumnRenamed("fold", self.fold), self.fold) if training else rows.crossJoin(F.broadcast(base))
        for name in self.columns:
            rates = self._rates(self.counts[name], training).withColumnsRenamed({"n": "_n", "yes": "_yes", "fold": "_fold"})
            same = out[name].eqNullSafe(rates["value"])
            out = out.join(rates, same & (out[self.fold] == rates["_fold"]) if training else same, "left")
            share = (F.coalesce("_yes", F.lit(0)) + self.weight * F.col("_base")) / (F.coalesce("_n", F.lit(0)) + self.weight)
            out = out.withColumn(f"{name}_rate", F.log(share / (1 - share))).drop("value", "_n", "_yes", "_fold")
        return out.drop("_base")
