"""Line deduplication by distinct site count, using only built-in DataFrame functions."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    posexplode,
    split,
    when,
    xxhash64,
)

from tremorlake.llm.frames import ROW_KEY, pack_row, row_key, checkpoint, unpack_row

LINE_KEY = ["line_high", "line_low"]
# Estimates within this many standard errors of the threshold are verified with an exact count.
SKETCH_MARGIN_SIGMAS = 6


def remove_boilerplate(
    docs: DataFrame,
    min_sites: int = 10,
    site_col: str = "source",
    keep_first: bool = False,
    sketch_bits: int = 10,
) -> DataFrame:
    """Remove every line that occurs on at least ``min_sites`` distinct sites, as identified by ``site_col``.

    Returns each input row with ``text`` rewritten, plus ``n_lines`` and ``n_removed_lines``. Input columns
    with those names are replaced and all others pass through. Lines are split on ``\\n`` and trimmed
    before comparison. With ``keep_first``, a line is retained in the document with the smallest
    ``doc_id`` that contains it, so a widely copied article is not removed from the corpus entirely.

    Blank lines are always kept. Null text stays null and has zero lines. A null site is excluded from the
    site count, but its documents are still cleaned. A null id never counts as the first occurrence.
    Duplicate rows count their site once and are all returned. Text is never truncated, and empty input
    produces empty output.
    """
    lines = checkpoint(hash_lines(docs, site_col))
    matches = lines.join(
        checkpoint(find_boilerplate_lines(lines, min_sites, sketch_bits)), LINE_KEY
    )
    if keep_first:
        matches = matches.where("doc_id IS NULL OR doc_id != first_doc_id")
    removals = matches.groupBy(*ROW_KEY).agg(collect_set("line_no").alias("removed"))

    joined = docs.select(pack_row(), *row_key()).join(removals, ROW_KEY, "left")
    joined = joined.select("row", "removed", split("row.text", "\n").alias("lines"))
    remaining = expr(
        "transform(array_except(sequence(0, size(lines) - 1), removed), line_no -> lines[line_no])"
    )
    return unpack_row(
        joined,
        text=when(col("removed").isNull(), col("row.text")).otherwise(
            array_join(remaining, "\n")
        ),
        n_lines=coalesce(array_size("lines"), lit(0)).cast("long"),
        n_removed_lines=coalesce(array_size("removed"), lit(0)).cast("long"),
    )


def hash_lines(docs: DataFrame, site_col: str) -> DataFrame:
    """Return one narrow row per non-blank line with its document keys, site hash, line number and 128-bit hash."""
    site_hash = when(col(site_col).isNotNull(), xxhash64(site_col)).alias("site")
    keyed_docs = docs.select(
        "doc_id", *row_key(), site_hash, split("text", "\n").alias("lines")
    )
    lines = keyed_docs.select(
        "doc_id", *ROW_KEY, "site", posexplode("lines").alias("line_no", "line")
    )
    trimmed = lines.withColumn("line", btrim("line", lit(" \t\r\v\f"))).where(
        "line != ''"
    )
    return trimmed.withColumns(
        {"line_high": xxhash64("line"), "line_low": xxhash64(lit(1), "line")}
    ).drop("line")


def find_boilerplate_lines(
    lines: DataFrame, min_sites: int, sketch_bits: int
) -> DataFrame:
    """Return the hash and ``first_doc_id`` of each line that occurs on at least ``min_sites`` sites.

    Each task shuffles one HyperLogLog sketch of sites per line, regardless of the line's frequency, and the
    aggregation merges the sketches. Only lines with an estimate near the threshold are counted exactly.
    """
    if min_sites < 1:
        raise ValueError("min_sites must be at least 1")
    margin = 1 + math.ceil(
        min_sites * SKETCH_MARGIN_SIGMAS * 1.04 / math.sqrt(2**sketch_bits)
    )
    estimate = hll_sketch_estimate(hll_sketch_agg("site", sketch_bits))
    approx_counts = lines.groupBy(*LINE_KEY).agg(
        estimate.alias("sites"), F.min("doc_id").alias("first_doc_id")
    )
    approx_counts = checkpoint(approx_counts.where(col("sites") >= min_sites - margin))

    above_margin = col("sites") > min_sites + margin
    borderline_lines = lines.join(approx_counts.where(~above_margin), LINE_KEY)
    exact_counts = borderline_lines.groupBy(*LINE_KEY, "first_doc_id").agg(
        count_distinct("site").alias("sites")
    )
    return (
        approx_counts.where(above_margin)
        .unionByName(exact_counts.where(col("sites") >= min_sites))
        .drop("sites")
    )
