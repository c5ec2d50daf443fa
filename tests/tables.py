"""Build small credit tables from hand-written rows (missing columns are NULL)."""

from __future__ import annotations

from riskfold.sources.schemas import CREDIT_SCHEMAS
from riskfold.sources.tables import CreditTables


def frame(spark, name, rows):
    schema = CREDIT_SCHEMAS[name]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def tables(spark, **rows) -> CreditTables:
    return CreditTables(**{name: frame(spark, name, rows.get(name, [])) for name in CREDIT_SCHEMAS})
