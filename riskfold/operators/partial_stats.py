"""Statistics per key that can be brought up to date with new rows alone.

``partial_stats`` reduces rows to one state per key: for each column how many values there are, their sum, squared
deviations from the mean, smallest and largest; and sketches of distinct values. ``merge_partials`` adds up two tables of
states, and ``finish_stats`` turns states into the columns that ``multi_stat_rollup`` gives for all rows at once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS = "_rows"


def partial_stats(df: DataFrame, key: str, columns: Sequence[str], distinct: Sequence[str] = ()) -> DataFrame:
    """One state per key. NULLs are skipped; a column of NULLs alone has the count 0 and otherwise NULLs.

    ``distinct`` names columns of whole numbers, strings or binary values whose distinct values are to be estimated.
    """
    states = [F.count(F.lit(1)).alias(ROWS)]
    for c in columns:
        values = F.col(c)
        deviations = F.var_pop(values) * F.count(values)
        states.append(F.struct(F.count(values).alias("n"), F.sum(values).alias("sum"), deviations.alias("squares"), F.min(values).alias("min"), F.max(values).alias("max")).alias(c))
    states += [F.hll_sketch_agg(c).alias(f"{c}_sketch") for c in distinct]
    return df.groupBy(key).agg(*states)


def _either(a: Column, b: Column, both: Column) -> Column:
    """``both``, or the one that isn't NULL."""
    return F.coalesce(both, a, b)


def merge_partials(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """The states of all rows, from those of two separate parts. Both have one row per key and the same columns."""
    a, b = old.alias("a"), new.alias("b")
    merged = [F.coalesce(F.col(f"a.{key}"), F.col(f"b.{key}")).alias(key)]
    for c in (c for c in old.columns if c != key):
        x, y = F.col(f"a.{c}"), F.col(f"b.{c}")
        if c == ROWS:
            merged.append(_either(x, y, x + y).alias(c))
        elif c.endswith("_sketch"):
            merged.append(_either(x, y, F.hll_union(x, y)).alias(c))
        else:
            n = x["n"] + y["n"]
            # The means' distance adds to the deviations; this form doesn't subtract large squares from each other.
            apart = F.pow(x["sum"] / x["n"] - y["sum"] / y["n"], 2) * x["n"] * y["n"] / n
            merged.append(
                F.struct(
                    _either(x["n"], y["n"], n).alias("n"),
                    _either(x["sum"], y["sum"], x["sum"] + y["sum"]).alias("sum"),
                    _either(x["squares"], y["squares"], x["squares"] + y["squares"] + apart).alias("squares"),
                    F.least(x["min"], y["min"]).alias("min"),
                    F.greatest(x["max"], y["max"]).alias("max"),
                ).alias(c)
            )
    return a.join(b, F.col(f"a.{key}").eqNullSafe(F.col(f"b.{key}")), "full").select(*merged)


def finish_stats(states: DataFrame, key: str, stats: Mapping[str, Sequence[str]], row_count_name: str | None = None, sum_default: float | None = 0.0) -> DataFrame:
    """Named statistics as ``<col>_<stat>``: sum, mean, max, min, std (sample), count, and approx_distinct where there is a sketch."""
    found = [F.col(key)]
    for c, names in stats.items():
        n, total = F.col(f"{c}.n"), F.col(f"{c}.sum")
        by_name = {
            "count": n,
            "sum": (total if sum_default is None else F.coalesce(total, F.lit(sum_default))).cast("double"),
            "mean": F.when(n > 0, total / n).cast("double"),
            "std": F.when(n > 1, F.sqrt(F.col(f"{c}.squares") / (n - 1))),
            "min": F.col(f"{c}.min").cast("double"),
            "max": F.col(f"{c}.max").cast("double"),
            "approx_distinct": F.hll_sketch_estimate(f"{c}_sketch"),
        } if c in states.columns else {"approx_distinct": F.hll_sketch_estimate(f"{c}_sketch")}
        found += [by_name[s].alias(f"{c}_{s}") for s in names]
    if row_count_name:
        found.append(F.col(ROWS).alias(row_count_name))
    return states.select(*found)
