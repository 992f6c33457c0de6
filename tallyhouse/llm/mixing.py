"""A mix of sources in target proportions, in built-in functions only.

A source gives complete epochs as long as its target allows. The rest is a weighted sample without replacement
(Efraimidis and Spirakis, "Weighted random sampling with a reservoir", 2006): documents are sorted by an exponential
key divided by their quality, and taken until the running sum of their sizes reaches the budget.

Running sums are made range by range, so neither a huge source nor a huge number of sources meets in one task. They
yield one cut-off key per source, so texts are never sorted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    log,
    nanvl,
    regexp_count,
    shiftrightunsigned,
    when,
    xxhash64,
    zeroifnull,
)

from tallyhouse.functions.expressions import named_columns
from tallyhouse.llm.frames import document_text, materialize, with_lookup
from tallyhouse.llm.words import word_count
from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.ordering import add_row_numbers, with_running_sums
from tallyhouse.sources.scratch import Scratch

MIN_QUALITY = 1e-6


def with_size_and_quality(documents: DataFrame) -> DataFrame:
    """Add `size`, the number of words, and a simple `quality`, which falls from 1 with the symbols per word."""
    symbols = regexp_count(document_text(), lit(r"[!#$%&*+<=>@\\^_{|}~]"))
    sized = documents.withColumn("size", word_count(document_text()))
    return sized.withColumn("quality", (col("size") + 1) / (col("size") + 1 + symbols))


def cyclic_weights(documents: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """`source` and `weight`: the sources take the weights of `cycle` in turn, by code point and with null last."""
    sources = add_row_numbers(
        documents.select("source").distinct(), [asc_nulls_last("source")], "place"
    )
    weight = lit([float(weight) for weight in cycle])[
        ((col("place") - 1) % len(cycle)).cast("int")
    ]
    return sources.select("source", weight.alias("weight"))


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Add `source_size`, the source's `target` and the document's `copies` in the mix.

    `documents` has `doc_id`, `source`, `size` in any unit of tokens, and `quality`. The sources of `weights` (`source`,
    `weight`) divide `share` times the total size among them. No target exceeds `max_epochs` times its source's size;
    the excess goes to the others by weight. A source misses its target by at most half a document.

    Null is a source like any other, and a source without a positive weight gets nothing. A document of null or no
    size is never taken, and one without a positive quality is drawn last. Rows equal in id, size and quality all
    count, and are drawn together like one document. The same `seed` gives the same mix under any partitioning.
    """
    size = greatest(col("size").cast("long"), lit(0))
    uniform = (
        shiftrightunsigned(xxhash64(lit(seed), "doc_id", size), 12) + 0.5
    ) / 2**52
    key = -log(uniform) / greatest(
        nanvl(col("quality").cast("double"), lit(0.0)), lit(MIN_QUALITY)
    )
    with Scratch(documents.sparkSession) as scratch:
        draws = materialize(
            documents.groupBy("source", key.alias("key")).agg(
                F.sum(size).alias("size")
            ),
            scratch,
        )
        sizes = materialize(
            draws.groupBy("source").agg(*named_columns(source_size="sum(size)")),
            scratch,
        )
        targets = materialize(
            _compute_targets(sizes, weights, share, max_epochs), scratch
        )
        plan = materialize(
            join_lookup(targets, _compute_cutoffs(draws, targets), "source", how="left")
        )

    def shares(found: Column) -> dict[str, Column]:
        is_drawn = coalesce(key <= found["last_key"], lit(False))
        copies = when(size > 0, found["epochs"] + is_drawn.cast("long")).otherwise(0)
        return {
            "source_size": found["source_size"],
            "target": found["target"],
            "copies": copies,
        }

    return with_lookup(documents, plan, {"source": col("source")}, shares)


def repeat_by_epoch(mixed: DataFrame) -> DataFrame:
    """The mix itself: each row of `mix_sources` as often as it is taken, with its `epoch` from 1."""
    return mixed.withColumn(
        "epoch", explode(expr("if(copies > 0, sequence(1L, copies), array())"))
    )


def _compute_targets(
    sizes: DataFrame, weights: DataFrame, share: float, max_epochs: float
) -> DataFrame:
    """Every target is `level` times its weight, or its cap if that is less.

    Sources reach their caps in the order of cap per weight. Supposing that exactly those before some source do gives
    a level that is never too high, and the right supposition gives the right level: so it is the greatest of them.
    """
    budget = share * (sizes.agg(F.sum("source_size")).first()[0] or 0)
    weights = (
        weights.groupBy("source")
        .agg(*named_columns(weight="double(max(weight))"))
        .where("weight > 0")
    )
    sources = join_lookup(sizes, weights, "source", how="left")
    sources = sources.withColumn("cap", col("source_size") * float(max_epochs))
    in_order = with_running_sums(
        sources.where("weight > 0"),
        [],
        [expr("cap / weight"), "source"],
        ["cap", "weight"],
    )
    left_over = budget - expr("cap_so_far - cap")
    level = in_order.agg(
        F.max(left_over / expr("greatest(weight_total - weight_so_far, 0) + weight"))
    ).first()[0]
    target = least("cap", zeroifnull("weight") * (level or 0.0))
    targets = sources.select("source", "source_size", target.alias("target"))
    return targets.withColumn(
        "epochs", expr("coalesce(floor(try_divide(target, source_size)), 0)")
    )


def _compute_cutoffs(draws: DataFrame, targets: DataFrame) -> DataFrame:
    """By source, the `last_key` of its unfinished epoch. A document is taken if most of it fits."""
    budgets = targets.selectExpr(
        "source", "target - epochs * source_size AS budget"
    ).where("budget > 0")
    in_order = with_running_sums(
        join_lookup(draws, budgets, "source"), ["source"], ["key"], ["size"]
    )
    return (
        in_order.where("size_so_far - size / 2 < budget")
        .groupBy("source")
        .agg(*named_columns(last_key="max(key)"))
    )
