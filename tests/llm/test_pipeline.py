"""The corpus pipeline on rows the test builds: what must go goes, clean documents reach the packing."""

from __future__ import annotations

import glob
import os

import numpy as np

import corpus_pipeline
from aptirisk.session import work_path


def prose(rng: np.random.Generator, n: int) -> str:
    common = "the of and to in a is that for it as was with be by on not he at are this have from".split()
    words = [rng.choice(common) if rng.random() < 0.45 else "".join(rng.choice(list("aeioubcdfglmnprst"), rng.integers(3, 9))) for _ in range(n)]
    return " ".join(w + "." if k % 11 == 10 else w for k, w in enumerate(words))


def test_stages(spark, tmp_path):
    rng = np.random.default_rng(6)
    clean = [prose(rng, 300) for _ in range(40)]
    passage, item = prose(rng, 80), prose(rng, 40)
    rows = [(k, t) for k, t in enumerate(clean)]
    rows += [(50, clean[0]), (51, clean[1] + "\n" + passage), (52, prose(rng, 300) + "\n" + passage), (53, prose(rng, 200) + "\n" + item)]
    rows += [(60, "too short"), (61, None), (62, "$$$ ### " * 100), (63, "same words again " * 60)]
    spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs, seen = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == columns
        seen[name] = {r.doc_id: r.text for r in docs.collect()}
        assert all(r.n_chars == len(r.text) for r in docs.collect())
    assert set(seen["quality_rules"]) == {*range(40), 50, 51, 52, 53}
    assert 50 not in seen["near_copies"] and set(range(40)) <= set(seen["near_copies"])
    last = seen["benchmark_passages"]
    assert all(last[k] == t for k, t in enumerate(clean))
    assert sum(" ".join(passage.split()[25:55]) in t for t in last.values()) == 1
    assert " ".join(item.split()[:12]) not in last[53]
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == set(last)


def stored_tables(spark) -> set[str]:
    return {path for path in glob.glob(f"{work_path(spark)}/*/*") if os.path.isdir(path)}


def test_odd_tables_pass_through_all_stages(spark, tmp_path):
    """Repeated rows, rows without an id, nulls everywhere and names that the stages use themselves."""
    rng = np.random.default_rng(7)
    clean = [prose(rng, 120) for _ in range(15)]
    rows = [(k, t, "en", 1, 1, "x") for k, t in enumerate(clean)] + [(3, clean[3], "en", 1, 1, "x")] * 2
    rows += [(None, prose(rng, 120), None, None, None, None), (None, prose(rng, 120), "de", 2, 2, "y"), (None, None, None, None, None, None), (90, "", "", 0, 0, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, runs int, fingerprint int, document string")
    for name, table in (("odd", docs), ("empty", docs.limit(0))):
        table.write.parquet(f"{tmp_path}/{name}/documents.parquet")
        spark.createDataFrame([(1, prose(rng, 40)), (None, None)], "item_id long, text string").write.parquet(f"{tmp_path}/{name}/benchmark.parquet")
    before = stored_tables(spark)
    packed = corpus_pipeline.run(spark, f"{tmp_path}/odd")
    assert len(stored_tables(spark) - before) == 1
    ids = [r.doc_id for r in packed.select("doc_id").collect()]
    assert sorted(i for i in ids if i is not None) == list(range(15)) and ids.count(None) == 2
    assert corpus_pipeline.run(spark, f"{tmp_path}/empty").count() == 0
