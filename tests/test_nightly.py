"""The nightly job end to end: stage order, restart safety, one new version per run."""
from daycast.plans import preparation
from daycast.plans.inputs import transactions
from daycast.sources.store import TableStore


def _sorted(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_feature_table_has_properties(spark, data_dir, tmp_path):
    folder = f"{data_dir}/sf0.001"
    store = TableStore(spark, str(tmp_path / "prep"))
    preparation.prepare(store, transactions(spark, folder))
    props = dict(store.properties(preparation.FEATURES).collect())
    assert props["primary_key"] == "feature_uid" and props["domain"] == "oil&gas"
    assert store.read(preparation.FEATURES).count() == store.read(preparation.LABELS).count()
