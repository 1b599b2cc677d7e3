"""Seeds written as headed CSV load back exactly as they were."""

from __future__ import annotations

from pyspark.sql import functions as F

from dimkit.plans import warehouse
from dimkit.sources.raw import read_source
from dimkit.sources.store import TableStore
from tests.conftest import data_dir


def test_seed_load_keeps_every_value(spark, scratch):
    path = data_dir("odd")
    profile = warehouse.seed_csv_load(spark, path, scratch)
    store = TableStore(spark, scratch)
    for name in warehouse.SEEDS:
        source, loaded = read_source(spark, path, name), store.read(name)
        text = [c for c, kind in source.dtypes if kind == "string"]
        source = source.withColumns({c: F.when(F.col(c) != "", F.col(c)) for c in text})
        assert source.exceptAll(loaded).isEmpty() and loaded.exceptAll(source).isEmpty(), name
    assert profile.groupBy("seed").count().count() == len(warehouse.SEEDS)
