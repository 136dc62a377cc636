"""The wide labelled (training) and scoring tables.

Plan, per input folder:

1. Each sitting type is read as text, featurised in its scan stage (no
   shuffle) and written to an intermediate Parquet table. This cuts lineage:
   the long text lists are parsed exactly once even if a later stage is retried.
   For a scoring table, sittings that are not requested are left out first.
2. The spine (labels or score requests) is left-joined on test_id to the records
   of both types; repeated records fan out.
3. Person history (previous-sitting values, gaps, deltas, profiles) reads a few
   columns of the feature tables only. The segmented history operator is skew-safe for
   the placeholder person.
4. Its rows are joined to the features by record number, which shuffles the wide
   rows once. Products and indexes are row expressions. The result is written as wide
   Parquet (one column per feature, so later readers prune columns); the
   ``features`` map form is a projection of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import spec
from ..jobs.features import risk_index_columns
from ..operators.featurize import features_map, wide_sittings
from ..operators.history import LagSpec, gap_since, person_history
from ..session import input_key, path_exists, work_path
from ..sources.sinks import write_parquet
from ..sources.tables import empty_sittings, read_optional_sittings, read_table, spread, union_ragged

ID_OUT = ["test_id", "primary_key", "test_date", "age", "test_date_year", "test_date_month"]
DELTA_ORDER = ("age", "a1_2_mean", "b10_1")
RECORD = "__record"  # a number of its own for every row of the feature tables


def featurised_sittings(spark: SparkSession, data_dir: str, stage_dir: str, fmt: str = "parquet",
                        materialise: bool = True, spine: DataFrame | None = None) -> DataFrame:
    """Wide features of all sittings (both types, other type's columns NULL), with ``source``.

    With ``spine`` only the sittings whose test_id it holds are featurised: parsing the trial lists is most of the work.
    A missing source counts as empty. With ``materialise`` each type is written
    to ``stage_dir/<type>`` (replacing an earlier copy) and read back, with a record number.
    """
    frames = read_optional_sittings(spark, data_dir, fmt)
    parts = []
    for test in ("A", "B"):
        layout = spec.LAYOUTS[test]
        raw = frames.get(test)
        if raw is None:
            raw = empty_sittings(spark, test)
        if spine is None:
            raw = spread(raw)
        else:
            # By id, so that a few large files are parsed by all cores; no second shuffle where the join has dealt them out.
            ids = spine.select("test_id").hint("shuffle_hash")
            raw = raw.join(ids, "test_id", "left_semi").repartition("test_id")
        wide = wide_sittings(raw, layout).withColumn("source", F.lit(test))
        if materialise:
            path = f"{stage_dir}/features_{test}"
            number = F.monotonically_increasing_id() * 2 + int(test == "B")
            write_parquet(wide.withColumn(RECORD, number), path)
            wide = spark.read.parquet(path)
        parts.append(wide)
    return union_ragged(parts)


def history_columns(rows: DataFrame) -> DataFrame:
    """Previous-sitting values, gap, deltas and person profiles beside the spine columns and record number of ``rows``.

    Lags and deltas use their own row orders (ties inside one sitting id are
    broken by different values), computed in the same segmented pass.
    """
    hist = person_history(
        rows.withColumn("age", F.col("age").cast("double")),
        [LagSpec(values=spec.LAG_VALUES),
         LagSpec(values=DELTA_ORDER, order=DELTA_ORDER, out_prefix="__dprev_")],
        profile=True, test_col="test", age_col="age")
    deltas = [(F.col(v) - F.col(f"__dprev_{v}")).alias(o) for o, v in spec.DELTA_VALUES.items()]
    inputs = {"primary_key", "test_date_numeric", *spec.LAG_VALUES, *DELTA_ORDER}
    kept = [c for c in hist.columns if c not in inputs and not c.startswith("__dprev_")]
    return hist.select(*kept, gap_since().alias("test_gap_time"), *deltas)


def build_wide_table(spark: SparkSession, data_dir: str, spine: str, stage_dir: str,
                     fmt: str = "parquet") -> DataFrame:
    """Spine rows with every feature as its own column (not yet written)."""
    with_label = spine == "train_labels"
    spine_cols = ["test_id", "test"] + (["label"] if with_label else [])
    s = read_table(spark, data_dir, spine).select(*spine_cols)
    # Most sittings are labelled, but a batch to score is a small part of them.
    feats = featurised_sittings(spark, data_dir, stage_dir, fmt, spine=None if with_label else s)
    inputs = dict.fromkeys(["primary_key", "test_date_numeric", *spec.LAG_VALUES, *DELTA_ORDER])
    rows = s.join(feats.select("test_id", RECORD, *inputs), "test_id", "left")
    # An unmatched spine row has no test month: its date is unknown (0), like a bad month.
    rows = rows.withColumn("test_date_numeric", F.coalesce(F.col("test_date_numeric"), F.lit(0.0)))
    wide = history_columns(rows).join(feats.drop("source", "test_id"), RECORD, "left").withColumn(
        "test_date_numeric", F.coalesce(F.col("test_date_numeric"), F.lit(0.0)))
    products = [(F.col(a) * F.col(b)).alias(o) for o, (a, b) in spec.RISK_PRODUCTS.items()]
    return wide.select("*", *products, *risk_index_columns()).select(*spine_cols, *ID_OUT[1:], *spec.wide_feature_names())


def wide_table_path(spark: SparkSession, data_dir: str, spine: str) -> str:
    return work_path(spark, "tables", spine, key=input_key(spark, data_dir, ("a_sittings", "b_sittings", spine)))


def write_wide_table(spark: SparkSession, data_dir: str, spine: str = "train_labels",
                     output_path: str | None = None, fmt: str = "parquet") -> str:
    """Build the wide table for ``spine`` and write it as Parquet (replacing an earlier copy)."""
    path = output_path or wide_table_path(spark, data_dir, spine)
    stage = f"{path}__stage"
    write_parquet(build_wide_table(spark, data_dir, spine, stage, fmt), path)
    return path


def load_or_build_wide_table(spark: SparkSession, data_dir: str, spine: str = "train_labels") -> DataFrame:
    """The saved wide table of ``spine`` when it exists, else build and save it first."""
    path = wide_table_path(spark, data_dir, spine)
    if not path_exists(spark, f"{path}/_SUCCESS"):
        write_wide_table(spark, data_dir, spine, path)
    return spark.read.parquet(path)


def as_feature_map(wide: DataFrame, with_label: bool = True) -> DataFrame:
    """The map form: ids, decoded age and month, and ``features`` with all 508 names."""
    head = ["test_id", "label", "test"] if with_label else ["test_id", "test"]
    return wide.select(*head, *ID_OUT[1:], features_map(spec.wide_feature_names()).alias("features"))


def training_table(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Build and save the wide labelled feature table; return its feature-map form."""
    path = write_wide_table(spark, data_dir, "train_labels", output_path)
    return as_feature_map(spark.read.parquet(path), with_label=True)


def scoring_table(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """The same table for the sittings to score; history comes from the request batch alone."""
    path = write_wide_table(spark, data_dir, "score_requests", output_path)
    return as_feature_map(spark.read.parquet(path), with_label=False)
