"""Mix sources to target weights by repeating each document a Poisson number of times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankwise.llm.tables import settled, with_results
from rankwise.sources.tables import read_table

LARGEST_MEAN = 200.0
EXPONENT = 0.7
BROADCAST_SOURCES = 2000  # each takes up to 4 kB


def balanced_weights(docs: DataFrame, exponent: float = EXPONENT, source: str = "source") -> DataFrame:
    """``source, weight``: each source's number of documents to a power; below 1 small sources gain."""
    return docs.groupBy(F.col(source).alias("source")).agg(F.pow(F.count("*"), F.lit(exponent)).alias("weight"))


def _hash_uniform(*parts):
    """A number in [0, 1) from the hash of the parts."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) * F.lit(2.0 ** -53)


def mix_sources(docs: DataFrame, weights: DataFrame, size: float = 1.0, seed: int = 0, source: str = "source",
                id_col: str = "doc_id") -> DataFrame:
    """Repeat documents so that sources stand in proportion to ``weights``, and shuffle all rows.

    ``weights`` has one row per source with ``source`` and ``weight``; sources that it lacks, or gives no positive
    weight, are left out.  The result has about ``size`` times as many rows as ``docs``.  A source's
    documents are repeated on average by the same rate: how often each one stands is a Poisson number, found by
    inverting the distribution at a hash of seed and id.  Equal ids have equal counts.  A null source is a source like any other.
    """
    packed = docs.select(F.struct("*").alias("doc"), F.col(source).alias("source"), F.col(id_col).alias("id"))
    counted = packed.groupBy("source").agg(F.count("*").alias("n"))
    wanted = weights.select(F.col("source").alias("named"), F.col("weight").cast("double").alias("weight")).where("weight > 0")
    every = settled(counted.join(wanted, F.col("source").eqNullSafe(F.col("named")), "left"))
    totals = every.agg(F.sum("weight").alias("weights"), F.sum("n").alias("rows"), F.count("*").alias("sources")).first()
    mean = F.col("weight") / F.lit(totals["weights"] or 1.0) * F.lit(float(totals["rows"] or 0) * size) / F.col("n")
    # A large mean is split into equal parts, whose counts add up to the same distribution.
    rates = every.where("weight > 0").select("source", "n", mean.alias("mean")).withColumn("parts", F.greatest(F.lit(1), F.ceil(F.col("mean") / LARGEST_MEAN)).cast("int"))
    rates = rates.withColumn("mean", F.col("mean") / F.col("parts")).select(F.col("source").alias("named"), "n", "parts", _distribution("mean").alias("below"))
    same = F.col("source").eqNullSafe(F.col("named"))
    if totals["sources"] <= BROADCAST_SOURCES:
        drawn = packed.join(F.broadcast(rates), same)
    else:  # fewer than BROADCAST_SOURCES sources can have more than that part of all rows; the others have too few to fill a task
        large = F.col("n") * BROADCAST_SOURCES > totals["rows"]
        drawn = packed.join(F.broadcast(rates.where(large)), same).union(packed.join(rates.where(~large), same))
    count = F.aggregate(F.sequence(F.lit(1), F.col("parts")), F.lit(0), lambda total, part: total + F.size(
        F.filter("below", lambda p: p <= _hash_uniform(F.lit(seed), part, F.col("id")))))
    copies = drawn.select("doc", "id", count.alias("copies")).where("copies > 0").select(
        "doc", "id", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
    place = F.xxhash64(F.lit(seed), F.lit("place"), F.col("id"), F.col("copy"))
    mixed = copies.select("doc", place.alias("place")).repartition("place").sortWithinPartitions("place")
    return mixed.select(*with_results(docs, "doc", {}))


def _distribution(mean: str):
    """P(count <= k) for k = 0, 1, ... until the rest is too small for a 53-bit number."""
    last = F.ceil(F.col(mean) + 12 * F.sqrt(F.col(mean)) + 24).cast("int")
    start = F.struct(F.exp(-F.col(mean)).alias("term"), F.array(F.exp(-F.col(mean))).alias("sums"))
    return F.aggregate(F.sequence(F.lit(1), last), start, lambda acc, k: F.struct(
        (acc["term"] * F.col(mean) / k).alias("term"),
        F.concat(acc["sums"], F.array(F.element_at(acc["sums"], -1) + acc["term"] * F.col(mean) / k)).alias("sums")),
        lambda acc: acc["sums"])


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, with small sources raised, in random order."""
    docs = read_table(spark, data_dir, "documents")
    return mix_sources(docs, balanced_weights(docs))
