"""Reading the credit tables.

Every table is one Parquet dataset ``<base>/<name>.parquet``. Readers keep the
scan lazy so Catalyst can prune columns and push filters into the Parquet
reader; floating NaN is turned into NULL on read, because Spark counts NaN as a
value and lets it spread through ``avg`` and ``max``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from riskfold.sources.schemas import CREDIT_SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN by NULL in every float or double column."""
    floating = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]
    return df.replace(float("nan"), None, subset=floating) if floating else df


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Lazy scan of one table with NaN read as NULL."""
    return nan_to_null(spark.read.parquet(table_path(base_dir, name)))


class CreditTables:
    """The seven raw tables of one data set.

    Each table is given as a DataFrame or as a zero-argument function that
    returns one; functions are called on first use, so a job touching two
    tables never lists or reads the schema of the other five.
    """

    def __init__(self, **tables: DataFrame | Callable[[], DataFrame]):
        names = set(CREDIT_SCHEMAS)
        if set(tables) != names:
            raise TypeError(f"expected the tables {sorted(names)}, got {sorted(tables)}")
        self._sources = dict(tables)
        self._frames: dict[str, DataFrame] = {}

    def _table(self, name: str) -> DataFrame:
        if name not in self._frames:
            src = self._sources[name]
            self._frames[name] = src if isinstance(src, DataFrame) else src()
        return self._frames[name]

    application_train = property(lambda self: self._table("application_train"))
    application_test = property(lambda self: self._table("application_test"))
    bureau = property(lambda self: self._table("bureau"))
    previous_application = property(lambda self: self._table("previous_application"))
    pos_cash_balance = property(lambda self: self._table("pos_cash_balance"))
    credit_card_balance = property(lambda self: self._table("credit_card_balance"))
    installments_payments = property(lambda self: self._table("installments_payments"))

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: self._table(name) for name in CREDIT_SCHEMAS}

    def replace(self, **tables: DataFrame | Callable[[], DataFrame]) -> CreditTables:
        """A copy with some tables swapped; the others stay unread until used."""
        sources = {n: self._frames.get(n, self._sources[n]) for n in CREDIT_SCHEMAS}
        sources.update(tables)
        return CreditTables(**sources)


def load_credit_tables(spark: SparkSession, base_dir: str) -> CreditTables:
    """All seven tables under ``base_dir``, each read when first used."""
    return CreditTables(**{name: (lambda name=name: read_table(spark, base_dir, name)) for name in CREDIT_SCHEMAS})
