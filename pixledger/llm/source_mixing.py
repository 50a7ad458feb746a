"""Mix sources to target weights by weighted sampling without replacement.

Each document draws an exponential key, scaled by its quality weight (Efraimidis-Spirakis): small
keys come first. A source whose target exceeds its size is first taken whole as often as it fits;
the rest of its target goes to the documents with the smallest keys, up to the exact word count.
Keys derive from the document and a seed, so reruns agree.

No source is sorted as a whole. Keys fall into buckets, whose sizes are summed in order; only the
one bucket per source where the budget ends is ordered document by document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pixledger.llm.words import NO_ID, WORD
from pixledger.session import materialize

MAX_EPOCHS = 3
BUCKETS = 4096
#: Quality weight by label; documents without one weigh 1.
QUALITY = {1: 2.0, 0: 0.5}


def source_targets(sources: DataFrame, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Add ``target`` to one row per source with ``source`` and ``source_size``.

    Sources in code point order, null last, weigh 1, 2, 3, repeating, and share the sum of all
    sizes. A target stops at ``max_epochs`` times its source's size; the excess goes to the others
    by weight until none is above.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weighted = sources.withColumn("weight", (F.row_number().over(order) - 1) % 3 + 1).withColumn(
        "cap", F.col("source_size") * max_epochs
    )
    # In order of cap per weight, the sources before the first uncapped one are the capped ones.
    everything = Window.partitionBy()
    filling = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    )
    return (
        weighted.withColumn("level", level)
        .withColumn("level", F.max(F.expr("IF(level * weight <= cap, level, NULL)")).over(everything))
        .withColumn("target", F.least(F.col("cap").cast("double"), F.col("level") * F.col("weight")))
        .select("source", "source_size", "target")
    )


def drawn(docs: DataFrame, seed: int = 17) -> DataFrame:
    """``docs`` with ``size`` and a random number ``draw`` per row instead of ``text``, which isn't needed any more."""
    bits = F.xxhash64(F.lit(seed), "doc_id", "text").bitwiseAND(F.lit(2**52 - 1))
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)).cast("long"), F.lit(0).cast("long"))
    return docs.select(
        "doc_id", "source", F.xxhash64("text").alias("key_text"), size.alias("size"),
        ((bits + 1) / F.lit(2.0**52 + 1)).alias("draw"),
    )


def mix_sources(
    docs: DataFrame, labels: DataFrame, seed: int = 17, max_epochs: int = MAX_EPOCHS, whole_docs: bool = False
) -> DataFrame:
    """``doc_id``, ``source``, ``key_text``, ``size``, ``source_size``, ``target`` and ``taken`` of every document.

    ``taken`` counts the words the mix takes from a document, repeats included. The document at
    which a source's budget ends gives only the words still missing; with ``whole_docs`` it is taken
    whole if at least half of it is missing, or else not at all. Null and empty texts have
    size 0 and give nothing; null sources form one source; repeated rows are taken separately.
    ``key_text`` is a hash that leads back to the text. Other columns are ignored.
    """
    keyed = (
        with_quality(drawn(docs, seed), labels)
        .withColumn("mix_key", -F.log("draw") / F.col("quality_weight"))
        .withColumn("mix_bucket", F.floor((1 - F.exp(-F.col("mix_key"))) * BUCKETS))
        .withColumn("mix_source", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")))
        .drop("draw", "quality_weight")
    )
    keyed = materialize(keyed)
    buckets = materialize(
        keyed.groupBy("mix_source", "mix_bucket")
        .agg(F.first("source").alias("source"), F.sum("size").alias("bucket_size"))
    )
    sources = buckets.groupBy("mix_source").agg(
        F.first("source").alias("source"), F.sum("bucket_size").alias("source_size")
    )
    targets = source_targets(sources.select("source", "source_size"), max_epochs).select(
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("mix_source"), "source_size", "target"
    )
    earlier = Window.partitionBy("mix_source").orderBy("mix_bucket").rowsBetween(Window.unboundedPreceding, -1)
    budget = F.round("target").cast("long")
    plan = materialize(
        buckets.drop("source")
        .withColumn("bucket_start", F.coalesce(F.sum("bucket_size").over(earlier), F.lit(0)))
        .join(targets, "mix_source")
        .withColumn("epochs", F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0))
        .withColumn("left_over", budget - F.col("epochs") * F.col("source_size"))
        .withColumn("room", F.col("left_over") - F.col("bucket_start"))
        .select("mix_source", "mix_bucket", "source_size", "target", "epochs", "room", "bucket_size")
    )
    planned = keyed.join(plan, ["mix_source", "mix_bucket"])
    whole = planned.where("room <= 0 OR room >= bucket_size").withColumn(
        "extra", F.expr("IF(room <= 0, 0L, size)")
    )
    within = (
        Window.partitionBy("mix_source", "mix_bucket")
        .orderBy("mix_key", "doc_id", "key_text")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    last = "IF(2 * (room - ahead) >= size, size, 0L)" if whole_docs else "room - ahead"
    split = (
        planned.where("room > 0 AND room < bucket_size")
        .withColumn("ahead", F.coalesce(F.sum("size").over(within), F.lit(0)))
        .withColumn("extra", F.expr(f"IF(room <= ahead, 0L, LEAST(size, {last}))"))
        .drop("ahead")
    )
    return (
        whole.unionByName(split)
        .withColumn("taken", F.col("epochs") * F.col("size") + F.col("extra"))
        .select("doc_id", "source", "key_text", "size", "source_size", "target", "taken")
    )


def with_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``quality_weight`` from the quality labels; the best label counts where several exist."""
    best = labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("quality").alias("best_quality"))
    weight = F.when(F.col("best_quality") == 1, QUALITY[1]).when(F.col("best_quality") == 0, QUALITY[0]).otherwise(1.0)
    return docs.join(best, "doc_id", "left").withColumn("quality_weight", weight).drop("best_quality")


def repeat_whole(docs: DataFrame, mixed: DataFrame) -> DataFrame:
    """The rows of ``docs`` as often as ``mixed``, made with ``whole_docs``, takes them."""
    keys = [F.coalesce("doc_id", F.lit(NO_ID)).alias("mixed_id"), F.col("key_text").alias("mixed_text")]
    copies = mixed.where("taken > 0").groupBy(*keys).agg(F.sum(F.expr("taken DIV size")).alias("copies"))
    # Columns in a struct keep their names from clashing with the keys.
    rows = docs.select(F.struct("*").alias("row")).select(
        "row", F.coalesce("row.doc_id", F.lit(NO_ID)).alias("mixed_id"), F.xxhash64("row.text").alias("mixed_text")
    )
    once = copies.where("copies = 1")
    several = rows.join(copies.where("copies > 1"), ["mixed_id", "mixed_text"]).dropDuplicates(["mixed_id", "mixed_text"])
    several = several.select("row", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
    single = rows.join(once, ["mixed_id", "mixed_text"], "left_semi")
    return single.select("row.*").unionByName(several.select("row.*"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document the mix takes, against its source's target."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "source")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return mix_sources(docs, labels).select("doc_id", "size", "source_size", "target", "taken", "source")
