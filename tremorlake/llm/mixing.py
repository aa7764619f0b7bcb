"""Resample sources to target weights using Poisson replication. Uses only built-in DataFrame functions."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_list,
    concat,
    create_map,
    exp,
    explode,
    expr,
    least,
    lit,
    octet_length,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    try_element_at,
    when,
    xxhash64,
)

from tremorlake.llm.frames import pack_row, checkpoint_with_metric, unpack_row
from tremorlake.operators.joins import Lookup

# Documents with more copies than this are replicated across multiple tasks.
COPIES_PER_RUN = 4096
# Standard deviations covered by the Poisson CDF table. A 53-bit uniform draw cannot fall outside this range.
POISSON_TAIL_SIGMAS = 9


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Resample and shuffle documents so that each ``source`` has its target share of the total bytes.

    Target shares are ``weights`` normalised over the sources present in the input; unlisted sources are
    dropped. Without ``weights``, shares are proportional to source size raised to ``1 / temperature``.
    The expected output size is ``epochs`` times the input size. Each document's copy count is the Poisson
    quantile, at its source's sampling rate, of a hash of the seed, id and text, so the result is
    deterministic regardless of partitioning or task retries.

    Returns the input columns plus ``repetition_rate``, ``n_copies``, ``copy_no`` (zero-based) and
    ``shuffle_key``, sorted by ``shuffle_key``. Input columns with those names are overwritten.
    A null source is treated as a separate source. A text's size is its uncapped byte length plus one for
    the terminator, so null and empty texts are sampled too. Null ids are hashed like any other value.
    Duplicate rows get the same copy count and keys. Empty input or zero total weight gives an empty result.
    """
    if temperature <= 0 or not all(
        0 <= value < math.inf for value in (epochs, *(weights or {}).values())
    ):
        raise ValueError(
            "temperature must be positive; epochs and weights must be finite and not negative"
        )
    sized_df = docs.select(
        pack_row(),
        _source_key(F.col("source")).alias("source_key"),
        (coalesce(octet_length("text"), lit(0)).cast("long") + 1).alias("size"),
        xxhash64(lit(seed), "doc_id", "text").alias("draw"),
    )
    rates_df, max_rate = checkpoint_with_metric(
        compute_sampling_rates(sized_df, weights, temperature, epochs), "max(rate)"
    )
    cdf_lookup = Lookup.of(
        build_poisson_tables(rates_df), nested_bytes="8 * size(cumulative)"
    )

    uniform = shiftrightunsigned("draw", 11) / float(2**53)
    n_copies = F.col("least_count") + size(
        F.filter("cumulative", lambda probability: probability <= uniform)
    )
    copy_counts_df = cdf_lookup.join(sized_df, ["source_key"]).select(
        "row", "draw", "rate", n_copies.alias("n_copies")
    )
    last_run = expr(f"(n_copies - 1) div {COPIES_PER_RUN}")
    runs_df = copy_counts_df.withColumn(
        "run", explode(when(F.col("n_copies") > 0, sequence(lit(0), last_run)))
    )
    if (max_rate or 0) > COPIES_PER_RUN:
        runs_df = runs_df.repartition(
            docs.sparkSession.sparkContext.defaultParallelism, "draw", "run"
        )
    first_copy = F.col("run") * COPIES_PER_RUN
    copy_numbers = sequence(
        first_copy, least(first_copy + COPIES_PER_RUN, "n_copies") - 1
    )
    replicated_df = unpack_row(
        runs_df.withColumn("copy_no", explode(copy_numbers)),
        repetition_rate=F.col("rate"),
        n_copies=F.col("n_copies"),
        copy_no=F.col("copy_no"),
        shuffle_key=xxhash64("draw", "copy_no"),
    )
    return replicated_df.orderBy("shuffle_key")


def compute_sampling_rates(
    sized_df: DataFrame,
    weights: Mapping[str | None, float] | None,
    temperature: float,
    epochs: float,
) -> DataFrame:
    """Return ``(source_key, rate)``, the mean copies per document each source needs to reach its target share."""
    if weights is None:
        weight = F.pow("size", 1 / temperature)
    else:
        entries = [
            col
            for name, value in weights.items()
            for col in (_source_key(lit(name)), lit(float(value)))
        ]
        weight_map = create_map(*entries).cast("map<string,double>")
        weight = coalesce(try_element_at(weight_map, F.col("source_key")), lit(0.0))
    sources_df = (
        sized_df.groupBy("source_key")
        .agg(F.sum("size").alias("size"))
        .withColumn("weight", weight)
    )
    sources_df, total = checkpoint_with_metric(
        sources_df, "struct(sum(size) AS size, sum(weight) AS weight)"
    )
    bytes_per_weight = epochs * total.size / total.weight if total.weight else 0.0
    rate = F.col("weight") * bytes_per_weight / F.col("size")
    return sources_df.select("source_key", rate.alias("rate")).where("rate > 0")


def build_poisson_tables(rates_df: DataFrame) -> DataFrame:
    """Build each source's Poisson CDF table (``cumulative``) for counts starting at ``least_count``.

    Terms are computed from the log ratios of consecutive terms and then normalised, which avoids
    overflow at large rates. Table length grows only with the square root of the rate.
    """
    half_width = f"{POISSON_TAIL_SIGMAS} * (sqrt(rate) + 2)"
    counts_df = rates_df.selectExpr(
        "*",
        f"explode(sequence(greatest(0, floor(rate - {half_width})), ceil(rate + {half_width}))) AS k",
    )
    source_window = Window.partitionBy("source_key")
    cumulative_window = source_window.orderBy("k")
    terms_df = counts_df.withColumn(
        "term", exp(F.sum(expr("if(k = 0, 0, ln(rate / k))")).over(cumulative_window))
    )
    cdf_df = terms_df.withColumn(
        "probability",
        F.sum("term").over(cumulative_window) / F.sum("term").over(source_window),
    )
    return cdf_df.groupBy("source_key", "rate").agg(
        F.min("k").alias("least_count"),
        sort_array(collect_list("probability")).alias("cumulative"),
    )


def _source_key(source: Column) -> Column:
    """Return a non-null join key that distinguishes a null source from every named source."""
    return coalesce(concat(lit(":"), source.cast("string")), lit(""))
