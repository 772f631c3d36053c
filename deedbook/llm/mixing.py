"""Mixing sources to target weights by Poisson replication, with built-in functions only.

A source that should make up twice its present share has a repetition rate of 2. Each of its
documents is then emitted a Poisson-distributed number of times with that mean. The draw comes from
a hash of the document, so it needs no coordination within a source, however large, and a retried
task repeats it exactly.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    exp,
    expr,
    floor,
    greatest,
    isnull,
    length,
    lit,
    map_from_arrays,
    shiftrightunsigned,
    size,
    sort_array,
    try_element_at,
    when,
    xxhash64,
)

from deedbook.llm.tables import pack_row, row_key, sanitize_text
from deedbook.operators.sizing import get_shuffle_task_count
from deedbook.operators.skew import salted_join
from deedbook.sources.scratch import materialise


def fixed_weights(weights: Mapping[str | None, float]) -> Column:
    """A stated weight for each source; `None` names the null source, and unlisted ones get 0."""
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("weights must not be negative")
    named = {
        source: float(weight)
        for source, weight in weights.items()
        if source is not None
    }
    listed = map_from_arrays(
        lit(list(named)).cast("array<string>"),
        lit(list(named.values())).cast("array<double>"),
    )
    unlisted = when(isnull("source"), float(weights.get(None, 0))).otherwise(0.0)
    return coalesce(try_element_at(listed, col("source")), unlisted)


def tempered_weights(temperature: float = 2.0) -> Column:
    """Weights by size: 1 keeps the present shares, and higher temperatures even them out."""
    return F.pow("size", 1 / temperature)


def compute_sampling_rates(
    docs: DataFrame, weight: Column, epochs: float = 1.0
) -> DataFrame:
    """Per `source`: its `size` in characters, its target `share` and the `rate` that reaches it.

    `weight` is an expression of `source` and `size`, and is normalised over the sources present.
    The mixture is `epochs` times as large as the input. An empty text counts as one character.
    """
    sizes = docs.groupBy("source").agg(
        F.sum(greatest(length(sanitize_text()), lit(1))).alias("size")
    )
    sources = materialise(sizes.withColumn("weight", weight.cast("double")))
    total_size, total_weight = sources.agg(F.sum("size"), F.sum("weight")).first()
    if total_size and not total_weight:
        raise ValueError("no source of the documents has a positive weight")
    share = col("weight") / lit(total_weight)
    rate = share * epochs * lit(total_size) / col("size")
    return sources.select("source", "size", share.alias("share"), rate.alias("rate"))


def build_poisson_tables(rates: DataFrame) -> DataFrame:
    """Per source with a positive rate: the `cumulative` probabilities of counts from `fewest` on.

    The table spans ten standard deviations and a margin, beyond which the probability is below
    the resolution of a double. It is built from logarithms, so that no rate underflows.
    """
    reach = "10 * sqrt(rate) + 20"
    counts = f"explode(sequence(greatest(0L, floor(rate - ({reach}))), ceil(rate + {reach})))"
    source = Window.partitionBy("source")
    so_far = source.orderBy("count")
    return (
        rates.filter("rate > 0")
        .selectExpr("source", "rate", f"{counts} AS count")
        .withColumn(
            "log_mass", F.sum(expr("ln(rate / greatest(count, 1))")).over(so_far)
        )
        .withColumn("mass", exp(col("log_mass") - F.max("log_mass").over(source)))
        .withColumn("reached", F.sum("mass").over(so_far) / F.sum("mass").over(source))
        .groupBy("source")
        .agg(
            F.min("count").alias("fewest"),
            sort_array(collect_list("reached")).alias("cumulative"),
        )
    )


def _hash_to_uniform(hashed: Column) -> Column:
    """A 64-bit hash as a number from 0 up to 1."""
    return shiftrightunsigned(hashed, 11) / float(1 << 53)


def mix_sources(
    docs: DataFrame,
    weight: Column,
    epochs: float = 1.0,
    seed: int = 0,
    numbered: bool = True,
) -> DataFrame:
    """The documents, each as often as its draw says, in one random order over all partitions.

    If `numbered`, two columns are added or replaced: `copy` counts a document's copies from 1, and
    `position`, from 0 up to 1, is what the rows are sorted by. Rows and order depend on the `seed`
    and not on partitioning. A null `source` is a source of its own. Rows that are equal in
    `doc_id` and `text` get the same draw. See `repetition_rates` for `weight` and `epochs`.
    """
    # Inside an array, a null source joins like any other.
    source_key = array("source").alias("source_key")
    tables = build_poisson_tables(compute_sampling_rates(docs, weight, epochs))
    tables = materialise(tables.select(source_key, "fewest", "cumulative"))
    rows = docs.select(
        pack_row(), source_key, xxhash64(lit(seed), row_key()).alias("draw")
    )
    passed = F.filter(
        "cumulative", lambda reached: reached <= _hash_to_uniform(col("draw"))
    )
    partitions = get_shuffle_task_count(docs.sparkSession)
    copies = (
        salted_join(rows, tables, ["source_key"], spread_by="draw")
        .select("row", "draw", (col("fewest") + size(passed)).alias("count"))
        .selectExpr(
            "row", "draw", "explode(IF(count > 0, sequence(1L, count), NULL)) AS copy"
        )
        .select(
            "row", "copy", _hash_to_uniform(xxhash64("draw", "copy")).alias("position")
        )
        # Positions are uniform, so equal ranges balance without the sampling pass of a sort.
        .repartitionById(partitions, floor(col("position") * partitions).cast("int"))
        .sortWithinPartitions("position")
    )
    row = col("row")
    if numbered:
        row = row.withField("copy", col("copy")).withField("position", col("position"))
    return copies.select(row.alias("row")).select("row.*")
