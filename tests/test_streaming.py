"""The streaming feature store: files arriving in two batches, a restart in
between, every input row exactly once, values equal to the batch featuriser."""

from __future__ import annotations

import tempfile

from aptirisk import spec
from aptirisk.operators.featurize import featurize
from aptirisk.sources.tables import read_sittings
from aptirisk.streaming.featurize_stream import run_feature_store


def test_restart_keeps_every_row_once(spark, small_dir):
    src = tempfile.mkdtemp(prefix="aptirisk-src-")
    store = tempfile.mkdtemp(prefix="aptirisk-store-")
    a = read_sittings(spark, small_dir, "A")
    b = read_sittings(spark, small_dir, "B")
    a_first, a_second = a.randomSplit([0.5, 0.5], seed=1)
    # first arrival: half of A and all of B
    a_first.coalesce(1).write.parquet(f"{src}/batch1", mode="overwrite")
    b.coalesce(1).write.parquet(f"{src}/batch1b", mode="overwrite")
    import glob
    import shutil
    for i, f in enumerate(glob.glob(f"{src}/batch1/*.parquet")):
        shutil.copy(f, f"{src}/a_sittings_part1_{i}.parquet")
    for i, f in enumerate(glob.glob(f"{src}/batch1b/*.parquet")):
        shutil.copy(f, f"{src}/b_sittings_part1_{i}.parquet")
    run_feature_store(spark, src, f"{store}/table", f"{store}/ckpt")
    n1 = spark.read.parquet(f"{store}/table").count()
    assert n1 == a_first.count() + b.count()
    # restart with nothing new: nothing is added
    run_feature_store(spark, src, f"{store}/table", f"{store}/ckpt")
    assert spark.read.parquet(f"{store}/table").count() == n1
    # second arrival
    a_second.coalesce(1).write.parquet(f"{src}/batch2", mode="overwrite")
    for i, f in enumerate(glob.glob(f"{src}/batch2/*.parquet")):
        shutil.copy(f, f"{src}/a_sittings_part2_{i}.parquet")
    run_feature_store(spark, src, f"{store}/table", f"{store}/ckpt")
    out = spark.read.parquet(f"{store}/table")
    assert out.count() == a.count() + b.count()
    # values equal the batch featuriser on the same rows
    batch = featurize(a, spec.A).collect()
    stream = {r.test_id: r for r in out.collect()}
    for r in batch[:50]:
        s = stream[r.test_id]
        for k, v in r.features.items():
            w = s.features[k]
            assert (v is None and w is None) or abs(v - w) < 1e-9
        assert all(s.features[k] is None for k in spec.B.feature_names())
