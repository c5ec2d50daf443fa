"""Feature blocks kept as stored tables: build, reuse, refresh and incremental merge.

``store_feature_blocks`` writes each of the fourteen blocks as a keyed table
(SK_ID_CURR, split, features) and reuses a stored block while its definition
version and the fingerprint of the tables it reads are unchanged, so a rerun
after a stop computes only the blocks that never committed.
``refresh_feature_blocks`` recomputes named blocks and any block whose inputs
changed. ``upsert_feature_matrix`` merges recomputed rows for applicants whose
rows changed into a stored long feature matrix and drops vanished applicants.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.operators.rollups import union_all
from riskfold.plans import feature_matrix as fm
from riskfold.plans.credit_encodings import saved_category_dictionary
from riskfold.plans.credit_features import spine
from riskfold.session import ensure_checkpoint_dir, shared_dir
from riskfold.sources.feature_store import BlockDef, latest_commit, materialize, read_block
from riskfold.sources.keyed_store import KeyedStore, StoredState
from riskfold.sources.schemas import CREDIT_SCHEMAS
from riskfold.sources.store import files_fingerprint, row_hash, table_fingerprint
from riskfold.sources.tables import CreditTables, load_credit_tables, table_path

KEY = fm.KEY
APPLICATION_TABLES = ("application_train", "application_test")

# The input tables each block reads, besides both application tables.
BLOCK_HISTORY_TABLES = {
    "applicant_profile": (),
    "applicant_categories": (),
    "affordability_ratios": (),
    "application_timing": (),
    "goods_price": (),
    "age_and_tenure": (),
    "prior_application_outcomes": ("previous_application",),
    "bureau_exposure": ("bureau",),
    "prior_application_timing": ("previous_application",),
    "sales_channel_size": ("previous_application",),
    "card_usage": ("credit_card_balance",),
    "loan_balance_stats": ("pos_cash_balance",),
    "loan_current_status": ("pos_cash_balance",),
    "repayment_behaviour": ("installments_payments",),
}
# Definition versions; raising one forces that block to be recomputed everywhere.
BLOCK_VERSIONS = {name: "1" for name in BLOCK_HISTORY_TABLES}


class _Fingerprints:
    """Per-table fingerprints, computed at most once per run: file metadata when the
    tables' folder is known (a listing, no scan), else the rows' content."""

    def __init__(self, t: CreditTables, spark: SparkSession | None = None, base_dir: str | None = None):
        self.tables = t.as_dict()
        self.spark, self.base_dir = spark, base_dir
        self.cache: dict[str, tuple[int, str]] = {}

    def of(self, names: Sequence[str]) -> str:
        for n in names:
            if n not in self.cache:
                if self.base_dir is not None:
                    self.cache[n] = files_fingerprint(self.spark, table_path(self.base_dir, n))
                else:
                    self.cache[n] = table_fingerprint(self.tables[n])
        payload = json.dumps({n: self.cache[n] for n in sorted(names)})
        return hashlib.sha256(payload.encode()).hexdigest()[:20]


def store_root(spark: SparkSession, base_dir: str) -> str:
    """The default store of a data set: one folder per input location under the shared folder."""
    return shared_dir(spark, "riskfold-feature-store", hashlib.sha256(base_dir.encode()).hexdigest()[:16])


def _block_defs(t: CreditTables, spark: SparkSession | None = None, base_dir: str | None = None) -> list[BlockDef]:
    frames = fm.block_frames(t)
    splits = spine(t).select(KEY, "split")
    prints = _Fingerprints(t, spark, base_dir)
    defs = []
    for name in fm.BLOCK_NAMES:
        frame = frames[name]
        tables = APPLICATION_TABLES + BLOCK_HISTORY_TABLES[name]
        defs.append(
            BlockDef(
                name=name,
                compute=lambda frame=frame: frame.join(splits, KEY, "inner").select(
                    KEY, "split", *[c for c in frame.columns if c != KEY]
                ),
                version=BLOCK_VERSIONS[name],
                fingerprint=lambda tables=tables: prints.of(tables),
            )
        )
    return defs


def store_feature_blocks(
    spark: SparkSession, t: CreditTables, root: str, force: Sequence[str] = (), base_dir: str | None = None
) -> dict:
    """Make every block current. With ``base_dir`` the input check lists file metadata only."""
    return materialize(spark, root, _block_defs(t, spark, base_dir), force)


def assemble_stored_matrix(spark: SparkSession, t: CreditTables, commits: dict) -> DataFrame:
    """The long feature matrix from the stored blocks, joined by key."""
    wide = spine(t)
    for name in fm.BLOCK_NAMES:
        block = read_block(spark, commits[name][0]).drop("split")
        new_cols = [c for c in block.columns if c != KEY and c not in wide.columns]
        wide = wide.join(block.select(KEY, *new_cols), KEY, "inner")
    return fm.to_long(wide.select(*fm.ID_COLUMNS, *fm.FEATURES), fm.FEATURES)


def feature_blocks_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store every feature block (reusing completed ones) and return the long matrix built from them."""
    t = load_credit_tables(spark, base_dir)
    commits = store_feature_blocks(spark, t, store_root(spark, base_dir), base_dir=base_dir)
    return assemble_stored_matrix(spark, t, commits)


DEFAULT_REFRESH = ("bureau_exposure", "repayment_behaviour")


def refresh_feature_blocks(
    spark: SparkSession, t: CreditTables, root: str, names: Sequence[str], base_dir: str | None = None
) -> DataFrame:
    """(block_name, n_rows, recomputed) after recomputing named and out-of-date blocks."""
    unknown = set(names) - set(fm.BLOCK_NAMES)
    if unknown:
        raise ValueError(f"unknown feature blocks: {sorted(unknown)}")
    commits = store_feature_blocks(spark, t, root, force=names, base_dir=base_dir)
    rows = [(name, commits[name][0].n_rows, commits[name][1]) for name in fm.BLOCK_NAMES]
    return spark.createDataFrame(rows, "block_name string, n_rows bigint, recomputed boolean")


def feature_block_refresh(spark: SparkSession, base_dir: str, names: Sequence[str] = DEFAULT_REFRESH) -> DataFrame:
    """Recompute the named blocks (and any whose inputs changed); report every stored block.

    An empty store is built first, so that the report does not depend on earlier runs.
    """
    t = load_credit_tables(spark, base_dir)
    root = store_root(spark, base_dir)
    # Blocks are stored in order: without the first there is none.
    if latest_commit(spark, root, fm.BLOCK_NAMES[0]) is None:
        store_feature_blocks(spark, t, root, base_dir=base_dir)
    return refresh_feature_blocks(spark, t, root, names, base_dir=base_dir)


# ---------------------------------------------------------------- incremental merge


def applicant_signatures(t: CreditTables, names: Sequence[str] = tuple(CREDIT_SCHEMAS)) -> DataFrame:
    """(SK_ID_CURR, table_name, n_rows, row_hash): per applicant and table, an order-free
    content hash of the applicant's rows; any change to them changes the pair."""
    parts = [
        t.as_dict()[name].groupBy(KEY).agg(
            F.lit(name).alias("table_name"),
            F.count(F.lit(1)).alias("n_rows"),
            F.sum(row_hash(t.as_dict()[name].columns)).cast("string").alias("row_hash"),
        )
        for name in names
    ]
    return union_all(parts)


def _whole_table_inputs(t: CreditTables, dictionary: DataFrame) -> dict[str, str]:
    """Fingerprints of what all applicants' features share: the category dictionary, and the columns behind frequencies."""
    prev = t.previous_application.select("SELLERPLACE_AREA", "CHANNEL_TYPE")
    return {"dictionary": str(table_fingerprint(dictionary)), "frequencies": str(table_fingerprint(prev))}


def _file_prints(spark: SparkSession, base_dir: str | None) -> dict[str, str]:
    return {n: str(files_fingerprint(spark, table_path(base_dir, n))) for n in CREDIT_SCHEMAS} if base_dir else {}


def _matrix_store(spark: SparkSession, root: str) -> KeyedStore:
    return KeyedStore(spark, f"{root}/matrix", KEY)


def _stored_rows(wide: DataFrame) -> DataFrame:
    """The form in which the matrix is stored and merged: one row per applicant, all features as doubles."""
    return wide.select(*fm.ID_COLUMNS, *[F.col(c).cast("double").alias(c) for c in fm.FEATURES])


def _long_matrix(store: KeyedStore, state: StoredState) -> DataFrame:
    return fm.to_long(store.read(state, "rows"), fm.FEATURES)


def store_feature_matrix(spark: SparkSession, t: CreditTables, root: str, base_dir: str | None = None) -> DataFrame:
    """Compute and store the full matrix of ``t``, with what later merges need to find changes. Returns it in long form."""
    store = _matrix_store(spark, root)
    dictionary = saved_category_dictionary(t)
    notes = {"shared": _whole_table_inputs(t, dictionary), "files": _file_prints(spark, base_dir)}
    rows = _stored_rows(fm.feature_matrix_wide(t, dictionary))
    return _long_matrix(store, store.write({"rows": rows, "signatures": applicant_signatures(t)}, notes))


def upsert_feature_matrix(spark: SparkSession, t: CreditTables, root: str, base_dir: str | None = None) -> DataFrame:
    """Merge recomputed rows for changed and new applicants into the stored matrix; drop vanished ones.

    An applicant is recomputed when any of its rows in any table changed, and only the buckets that hold such
    applicants are written again. With ``base_dir``, the folder that ``t`` was read from, tables whose files are those of
    the merge before are not searched for changes. When a whole-table input changed (the category
    dictionary, or the seller and channel columns behind the frequency features) every applicant it
    reaches is recomputed: all applicants for the dictionary, those with earlier applications for the frequencies.
    """
    store = _matrix_store(spark, root)
    state = store.latest()
    # Stores of an earlier version hold a row per feature and are written anew.
    if state is None or set(store.read(state, "rows").columns) != {*fm.ID_COLUMNS, *fm.FEATURES}:
        return store_feature_matrix(spark, t, root, base_dir)
    ensure_checkpoint_dir(spark)
    files, before = _file_prints(spark, base_dir), state.notes["files"]
    to_search = [n for n in CREDIT_SCHEMAS if n not in files or files[n] != before.get(n)]
    dictionary = saved_category_dictionary(t)
    notes = {"shared": _whole_table_inputs(t, dictionary) if to_search else state.notes["shared"], "files": files}
    if not to_search:
        return _long_matrix(store, state)

    old = store.read(state, "signatures")
    new = applicant_signatures(t, to_search).checkpoint()
    same = F.col("o.n_rows").eqNullSafe(F.col("n.n_rows")) & F.col("o.row_hash").eqNullSafe(F.col("n.row_hash"))
    changed = (
        old.where(F.col("table_name").isin(to_search)).alias("o").join(new.alias("n"), [KEY, "table_name"], "full").where(~same).select(KEY)
    )
    keys_now = spine(t).select(KEY)
    if notes["shared"]["dictionary"] != state.notes["shared"]["dictionary"]:
        changed = changed.unionByName(keys_now)
    if notes["shared"]["frequencies"] != state.notes["shared"]["frequencies"]:
        changed = changed.unionByName(t.previous_application.select(KEY))
    changed = changed.distinct().checkpoint()

    to_compute = keys_now.join(changed, KEY, "left_semi")
    fresh = _stored_rows(fm.features_for_keys(t, to_compute, dictionary))
    signatures = new.unionByName(old.where(~F.col("table_name").isin(to_search))).join(changed, KEY, "left_semi")
    return _long_matrix(store, store.merge(state, changed, {"rows": fresh, "signatures": signatures}, notes))


def raw_table_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the seven raw tables with declared schemas into stored tables; (table_name, n_rows)."""
    from riskfold.sources.ingest import ingest_tables

    target = shared_dir(spark, "riskfold-raw", hashlib.sha256(base_dir.encode()).hexdigest()[:16])
    sources = {name: table_path(base_dir, name) for name in CREDIT_SCHEMAS}
    return ingest_tables(spark, sources, CREDIT_SCHEMAS, target)
