"""Statistics of applicants' payments and loan snapshots, kept up to date delivery by delivery.

A delivery brings new rows of a history table. Only these rows are read: they are reduced to one state per applicant, and
added to the stored states in the buckets where those applicants lie. Each delivery has a name that is committed together
with its effect, so a repeated one changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from riskfold.operators.partial_stats import finish_stats, merge_partials, partial_stats
from riskfold.plans.credit_features import KEY, LOAN_BALANCE_STATS, REPAYMENT_STATS, repayment_rows
from riskfold.session import ensure_checkpoint_dir
from riskfold.sources.keyed_store import KeyedStore


@dataclass(frozen=True)
class History:
    """A history table's statistics: the measured columns of its rows, and what is wanted of each."""

    rows: Callable[[DataFrame], DataFrame]
    stats: Mapping[str, Sequence[str]]
    row_count_name: str | None = None


PAYMENTS = History(repayment_rows, {"DIFF_EXPECTED_PMT": REPAYMENT_STATS, "DAYS_LATE": REPAYMENT_STATS})
LOAN_SNAPSHOTS = History(lambda pos: pos.select(KEY, *LOAN_BALANCE_STATS), LOAN_BALANCE_STATS, "SK_ID_CURR_count")


def add_delivery(spark: SparkSession, root: str, history: History, delivery: str, rows: DataFrame) -> bool:
    """Add a delivery's rows to the statistics stored under ``root``. False if it was added before.

    Rows already delivered must not come again under another name. An empty delivery is noted and changes nothing else.
    """
    store = KeyedStore(spark, root, KEY)
    state = store.latest()
    if state is not None and delivery in state.notes["deliveries"]:
        return False
    new = partial_stats(history.rows(rows), KEY, list(history.stats))
    if state is None:
        store.write({"states": new}, {"deliveries": [delivery]})
        return True
    ensure_checkpoint_dir(spark)
    new = new.checkpoint()
    old = store.read(state, "states", store.touched(state, new))
    same = old[KEY].eqNullSafe(new[KEY])
    store.merge(state, new, {"states": merge_partials(old.join(new, same, "left_semi"), new, KEY)}, {"deliveries": [*state.notes["deliveries"], delivery]})
    return True


def history_statistics(spark: SparkSession, root: str, history: History) -> DataFrame:
    """The statistics of all deliveries so far, one row per applicant that has rows."""
    store = KeyedStore(spark, root, KEY)
    state = store.latest()
    if state is None:
        raise FileNotFoundError(f"no delivery has been added under {root}")
    return finish_stats(store.read(state, "states"), KEY, history.stats, history.row_count_name)
