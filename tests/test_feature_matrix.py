"""The fused feature matrix equals the fourteen blocks computed one by one and joined by key."""

import pytest

from riskfold.plans import feature_matrix as fm
from riskfold.plans.credit_features import spine
from riskfold.sources.tables import load_credit_tables
from tests.frames import assert_same_rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matrix_equals_separate_blocks(spark, data_root, scale):
    t = load_credit_tables(spark, f"{data_root}/{scale}")
    frames = fm.block_frames(t)
    assert fm.feature_columns_of(frames) == list(fm.FEATURES)
    wide = spine(t)
    for name in fm.BLOCK_NAMES:
        block = frames[name]
        new_cols = [c for c in block.columns if c != "SK_ID_CURR" and c not in wide.columns]
        wide = wide.join(block.select("SK_ID_CURR", *new_cols), "SK_ID_CURR", "inner")
    expected = wide.select(*fm.ID_COLUMNS, *fm.FEATURES).toPandas()
    got = fm.feature_matrix_wide(t).toPandas()
    assert len(got) == t.application_train.count() + t.application_test.count()
    assert_same_rows(got, expected, rel=1e-12, abs_tol=1e-12)


def test_assembled_arrays_keep_every_slot(spark, data_root):
    t = load_credit_tables(spark, f"{data_root}/sf0.001")
    arrays = fm.assemble_features(fm.feature_matrix_wide(t)).collect()
    assert {len(r["features"]) for r in arrays} == {153}
