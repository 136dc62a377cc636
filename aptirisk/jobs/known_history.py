"""A person's history as it was known in the month of each sitting.

The history features of the training table look at labelled sittings only. This job counts all
sittings of a person, labelled or not, that took place in an earlier month, so a value never
depends on the batch and never contains the future.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import readable_month
from ..sources.tables import read_table, tagged_sittings


def _months_of_people(sittings: DataFrame, firsts: DataFrame) -> DataFrame:
    """Per person one array with a row for each month that has a sitting: at most as many as there are months.

    Each holds the month, the smallest and largest test_id in it, and how many A and B sittings have their first record then.
    """
    seen = sittings.groupBy("primary_key", "month").agg(F.min("test_id").alias("low"), F.max("test_id").alias("high"))
    begun = firsts.select("primary_key", F.explode(F.array(*[F.struct(F.col(f"first_{s}").alias("month"), F.lit(s).alias("source")) for s in "ab"])).alias("x"))
    begun = begun.where("x.month IS NOT NULL").groupBy("primary_key", "x.month").agg(*[F.count_if(F.col("x.source") == s).alias(f"new_{s}") for s in "ab"])
    return seen.join(begun, ["primary_key", "month"], "left").groupBy("primary_key").agg(
        F.sort_array(F.collect_list(F.struct("month", "low", "high", F.coalesce("new_a", F.lit(0)).alias("new_a"), F.coalesce("new_b", F.lit(0)).alias("new_b")))).alias("months"))


def known_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per labelled or requested sitting, person and month: earlier A and B sittings of the person, and the years since.

    Months are counted whole. A sitting whose records name several people or months has a row for each; without
    a readable month or a person its values are NULL.
    """
    rows = tagged_sittings(spark, data_dir, columns=lambda lay: [F.col("test_id"), F.col("primary_key"), readable_month("test_date").alias("test_month")])
    # Months on one scale: 12 a year.
    rows = rows.withColumn("month", F.floor(F.col("test_month") / 100).cast("int") * 12 + F.col("test_month") % 100)
    dated = rows.where("primary_key IS NOT NULL AND month IS NOT NULL")
    firsts = dated.groupBy("primary_key", "test_id").agg(*[F.min(F.when(F.col("source") == s.upper(), F.col("month"))).alias(f"first_{s}") for s in "ab"])
    people = _months_of_people(dated, firsts)

    spine = read_table(spark, data_dir, "train_labels").select("test_id").union(read_table(spark, data_dir, "score_requests").select("test_id")).distinct()
    asked = spine.join(rows.select("test_id", "primary_key", "test_month", "month").distinct(), "test_id", "left")
    known = asked.join(firsts, ["primary_key", "test_id"], "left").join(people, "primary_key", "left")
    earlier = F.filter("months", lambda m: m["month"] < F.col("month"))
    others = F.filter("earlier", lambda m: (m["low"] != F.col("test_id")) | (m["high"] != F.col("test_id")))
    known = known.withColumn("earlier", earlier).withColumn("others", others)

    def count(source: str) -> F.Column:
        all_of_them = F.aggregate("earlier", F.lit(0).cast("long"), lambda n, m: n + m[f"new_{source}"])
        own = F.coalesce(F.col(f"first_{source}") < F.col("month"), F.lit(False)).cast("long")
        return F.when(F.col("month").isNotNull(), all_of_them - own).alias(f"earlier_{source}")

    def years(at: int) -> F.Column:
        return (F.col("month") - F.try_element_at("others", F.lit(at))["month"]) / 12

    return known.select("test_id", "primary_key", "test_month", count("a"), count("b"),
                        years(1).alias("years_since_first"), years(-1).alias("years_since_last"))


# ---- DuckDB reference SQL: every pair of a person's sittings is compared ----------

_MONTH = ("CASE WHEN regexp_full_match(test_date, '[0-9]{4}(0?[1-9]|1[0-2])(\\.0)?') THEN "
          "CAST(substring(test_date, 1, 4) AS INT) * 100 + CAST(regexp_extract(test_date, '^[0-9]{4}([0-9]+)', 1) AS INT) END")
_SERIAL = "({0}.test_month // 100 * 12 + {0}.test_month % 100)"
_AGE = f"({_SERIAL.format('t')} - {_SERIAL.format('e')}) / 12.0"

KNOWN_HISTORY_SQL = f"""
WITH s AS (SELECT 'A' AS source, test_id, primary_key, {_MONTH} AS test_month FROM a_sittings
           UNION ALL SELECT 'B', test_id, primary_key, {_MONTH} FROM b_sittings),
t AS (SELECT DISTINCT i.test_id, s.primary_key, s.test_month
      FROM (SELECT test_id FROM train_labels UNION SELECT test_id FROM score_requests) i LEFT JOIN s ON s.test_id = i.test_id)
SELECT t.test_id, t.primary_key, t.test_month,
  CASE WHEN t.primary_key IS NOT NULL AND t.test_month IS NOT NULL THEN count(DISTINCT e.test_id) FILTER (WHERE e.source = 'A') END AS earlier_a,
  CASE WHEN t.primary_key IS NOT NULL AND t.test_month IS NOT NULL THEN count(DISTINCT e.test_id) FILTER (WHERE e.source = 'B') END AS earlier_b,
  max({_AGE}) AS years_since_first, min({_AGE}) AS years_since_last
FROM t LEFT JOIN s e ON e.primary_key = t.primary_key AND e.test_id <> t.test_id AND e.test_month < t.test_month
GROUP BY t.test_id, t.primary_key, t.test_month"""
