"""Jaccard similarity of lines' character shingles, and cheap estimates of it, using only Spark SQL functions.

Pair filters are SQL predicates. Those that compare full shingle sets read the `a_set` and `b_set` columns.
"""

from dataclasses import dataclass
from itertools import accumulate
from math import comb

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, explode, expr, first, get

from shelftally.operators.joins import LookupTable
from shelftally.session import changed_settings
from shelftally.sinks.scratch import materialize

# Shingles are sliced from UTF-16 bytes, which allow constant-time indexing. As in Java, a
# character outside the Basic Multilingual Plane counts as two.
_ENCODING, _CHAR_BYTES = "UTF-16LE", 2
# Looking up a line's aggregation buffer costs as much as hashing a shingle, so batch several shingles per row.
_SHINGLES_PER_ROW = 4
# Approximate hashes per bin on the first attempt, usually enough to fill every bin. Only affects performance.
_HASHES_PER_BIN = 7
_PASSES = 16
# Number of MinHash values in a line's sketch, which stores the two lowest bits of each.
_SKETCH_VALUES = 32
_PARITY_WORDS = 16
# The JVM won't JIT-compile methods above this bytecode size; with this limit, Spark uses smaller ones for that stage.
_CODEGEN_CONF = {"spark.sql.codegen.hugeMethodLimit": "8000"}


@dataclass(frozen=True)
class LineSimilarity:
    """Similarity threshold and MinHash LSH parameters for near-duplicate line detection.

    The default bands miss about 0.02% of pairs exactly at the threshold, and far fewer above it.
    Candidates with low signature agreement are dropped before verification, which loses at most
    a `sketch_loss` fraction of the pairs at the threshold.
    """

    threshold: float = 0.8
    shingle_chars: int = 8
    bands: int = 16
    band_rows: int = 4
    sketch_loss: float = 0.0005

    def __post_init__(self):
        if not 1 <= self.bands * self.band_rows <= 64:
            raise ValueError("a signature has from 1 to 64 values")


def signatures(lines: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Compute the occurrence count (`copies`), one LSH bucket per band, and a `sketch` for each distinct `line`.

    Uses one-permutation MinHash (Li, Owen and Zhang, 2012): a shingle's hash selects a bin and each
    bin keeps its minimum hash, so a shingle costs one comparison rather than one per signature value.
    Later passes only fill bins that are still empty, because the pass number forms the high bits of
    the hash (Dahlgaard, Knudsen and Thorup, 2017).

    A signature equals the result of running all passes, so it depends only on the shingle set. Passes
    have no effect once every bin is filled, so each line starts with a pass count estimated from its
    length. If a bin is still empty, as happens with repetitive lines, the line is retried with all passes.
    The result is materialized.
    """
    value_cols = _value_names(similarity)
    initial_last_pass = f"int(least({_CHAR_BYTES * _HASHES_PER_BIN * len(value_cols)} div last, {_PASSES - 1}))"
    initial = _compute_bin_minima(
        _hash_shingles(lines, initial_last_pass, similarity), similarity
    )
    # Densification is expensive, so the few lines with empty bins keep their minima and are densified later.
    initial = initial.withColumn(
        "sparse", expr("if(empty != 0 AND NOT unfinished, minima, NULL)")
    )
    initial = materialize(_with_band_buckets(initial, similarity))

    flagged_lines = LookupTable(
        initial.filter("unfinished").select("line", "empty")
    ).extend(lines, "line", "empty")
    shingle_hashes = _hash_shingles(
        flagged_lines.dropna(subset="empty"), str(_PASSES - 1), similarity, "empty"
    )
    shingle_hashes = shingle_hashes.withColumn(
        "bins_hit",
        expr(f"if(pass <= {initial_last_pass}, bins_hit, bins_hit & nvl(empty, 0))"),
    )
    retried = _compute_bin_minima(
        shingle_hashes.filter("bins_hit != 0"), similarity
    ).select("line", "copies", "sketch", "minima")
    to_densify = materialize(
        retried.union(
            initial.dropna(subset="sparse").select("line", "copies", "sketch", "sparse")
        )
    )
    with changed_settings(lines.sparkSession, _CODEGEN_CONF):
        densified = materialize(
            _with_band_buckets(
                _densify_signatures(to_densify, value_cols, similarity.band_rows),
                similarity,
            )
        )
    return initial.filter("empty = 0").select(densified.columns).union(densified)


def with_shingle_set(
    df: DataFrame, text_col: str, output_col: str, similarity: LineSimilarity
) -> DataFrame:
    """Replace `text_col` with `output_col`, an array of its distinct shingle hashes."""
    # Lambdas are interpreted, so compute the start offsets and the distinct set outside them, in generated code.
    df = _with_materialized_column(df, "chars", f"encode({text_col}, '{_ENCODING}')")
    df = _with_materialized_column(
        df,
        "starts",
        f"sequence(1, {_last_shingle_start_sql(similarity)}, {_CHAR_BYTES})",
    )
    # As a lambda variable the bytes are passed by reference; reading them from the row copies them for every shingle.
    shingles_sql = (
        f"transform(starts, start -> xxhash64({_shingle_sql('start', similarity)}))"
    )
    df = df.withColumn(
        text_col,
        expr(f"explode_outer(transform(array(chars), chars -> {shingles_sql}))"),
    )
    return _with_materialized_column(
        df, output_col, f"array_distinct({text_col})"
    ).drop(text_col, "chars", "starts")


def parity_bitmaps(texts: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Compute a `parity` bitmap, where each distinct shingle flips one bit, and a `shingles` count per `line`."""
    shingles = with_shingle_set(texts, "text", "set", similarity).selectExpr(
        "line", "explode_outer(set) AS shingle"
    )
    word_sql = f"pmod(shiftright(shingle, 6), {_PARITY_WORDS}) AS word"
    bit_sql = "shiftleft(1L, int(shingle & 63)) AS bit"
    parity_words = [
        expr(f"bit_xor(if(word = {word_idx}, bit, 0L))")
        for word_idx in range(_PARITY_WORDS)
    ]
    by_line = shingles.selectExpr("line", word_sql, bit_sql).groupBy("line")
    return by_line.agg(
        array(*parity_words).alias("parity"), count("*").alias("shingles")
    )


def sketch_filter_sql(a: str, b: str, similarity: LineSimilarity) -> str:
    """Build a predicate that checks two sketches differ in no more values than is plausible at the threshold.

    Two-bit values collide by chance with probability 1/4.
    """
    n_values = min(similarity.bands * similarity.band_rows, _SKETCH_VALUES)
    p_mismatch = (1 - similarity.threshold) * 3 / 4
    pmf = (
        comb(n_values, k) * p_mismatch**k * (1 - p_mismatch) ** (n_values - k)
        for k in range(n_values)
    )
    max_mismatches = sum(cdf < 1 - similarity.sketch_loss for cdf in accumulate(pmf))
    return f"bit_count((({a} ^ {b}) | shiftrightunsigned({a} ^ {b}, 1)) & {0x5555555555555555}L) <= {max_mismatches}"


def parity_filter_sql(similarity: LineSimilarity) -> str:
    """Build a predicate that prunes pairs by the Hamming distance between their parity bitmaps.

    Shared shingles cancel out, so the distance is a lower bound on the size of the sets' symmetric difference.
    """
    hamming_distance = " + ".join(
        f"bit_count(a_parity[{word}] ^ b_parity[{word}])"
        for word in range(_PARITY_WORDS)
    )
    return _meets_threshold_sql(
        hamming_distance, similarity, sizes="a_shingles + b_shingles"
    )


def jaccard_filter_sql(similarity: LineSimilarity) -> str:
    """Build the exact Jaccard predicate on `a_set` and `b_set`, preceded by a cheap size check."""
    size_filter = _meets_threshold_sql("abs(size(a_set) - size(b_set))", similarity)
    exact_filter = _meets_threshold_sql(
        "2 * size(array_union(a_set, b_set)) - size(a_set) - size(b_set)", similarity
    )
    return f"{size_filter} AND {exact_filter}"


def _hash_shingles(
    lines: DataFrame, last_pass: str, similarity: LineSimilarity, *extra_cols: str
) -> DataFrame:
    """Return one row per shingle batch and pass up to `last_pass`, with the shingle keys and a `bins_hit` bitmap.

    Extracting a shingle is the expensive step, so it is done once for all `copies` and all passes.
    """
    n_bins = similarity.bands * similarity.band_rows
    steps = range(_SHINGLES_PER_ROW)
    starts = [f"start + {_CHAR_BYTES * step}" for step in steps]
    shingles = [
        _shingle_sql(f"if({start} > last, last, {start})", similarity)
        for start in starts
    ]
    hash_codes = ", ".join(f"hash({shingles[step]}) AS code_{step}" for step in steps)
    hashes = [
        expr(f"shiftleft(pass, 27) | shiftrightunsigned(hash(code_{step} ^ pass), 5)")
        for step in steps
    ]
    return (
        lines.groupBy("line")
        .agg(
            count("*").alias("copies"),
            *[first(name).alias(name) for name in ("text", *extra_cols)],
        )
        .selectExpr(
            "line",
            "copies",
            *extra_cols,
            f"coalesce(encode(text, '{_ENCODING}'), X'') AS chars",
        )
        .selectExpr("line", "copies", *extra_cols, "explode(array(chars)) AS chars")
        .withColumn(
            "last", expr(f"explode(array({_last_shingle_start_sql(similarity)}))")
        )
        .withColumn("passes", expr(f"explode(array(sequence(0, {last_pass})))"))
        .withColumn(
            "start",
            expr(f"explode(sequence(1, last, {_CHAR_BYTES * _SHINGLES_PER_ROW}))"),
        )
        .selectExpr("*", f"inline(array(struct({hash_codes})))")
        .withColumn("pass", explode("passes"))
        .withColumns({f"hash_{step}": hashes[step] for step in steps})
        .withColumns(
            {
                f"bin_{step}": expr(f"shiftright((hash_{step} & 65535) * {n_bins}, 16)")
                for step in steps
            }
        )
        .withColumns(
            {
                f"key_{step}": expr(f"shiftleft(bigint(bin_{step}), 32) | hash_{step}")
                for step in steps
            }
        )
        .withColumn(
            "bins_hit", expr(" | ".join(f"shiftleft(1L, bin_{step})" for step in steps))
        )
    )


def _compute_bin_minima(
    shingle_hashes: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Compute each line's bin `minima`, `sketch`, bitmap of `empty` bins, and `unfinished` flag."""

    def min_hash_for_bin(bin_idx: int) -> Column:
        # A key's high bits hold its bin index. XOR zeroes them for this bin, so its hashes sort first without a branch.
        keys = ", ".join(
            f"key_{step} ^ {bin_idx << 32}L" for step in range(_SHINGLES_PER_ROW)
        )
        return expr(
            f"min(least({keys})) FILTER (WHERE bins_hit & shiftleft(1L, {bin_idx}) != 0)"
        ).cast("int")

    n_bins = similarity.bands * similarity.band_rows
    empty_bins = expr(f"bit_or(bins_hit) ^ shiftrightunsigned(-1L, {64 - n_bins})")
    needs_retry = (empty_bins != 0) & (F.max("pass") < _PASSES - 1)
    line_signatures = shingle_hashes.groupBy("line").agg(
        F.max("copies"),
        empty_bins,
        needs_retry,
        array(*map(min_hash_for_bin, range(n_bins))),
    )
    line_signatures = line_signatures.toDF(
        "line", "copies", "empty", "unfinished", "minima"
    )
    # Each generator starts a new method in the generated code; a single method would be too large to JIT-compile.
    line_signatures = line_signatures.withColumn("minima", explode(array("minima")))
    sketch_indices = range(min(n_bins, _SKETCH_VALUES))
    sketch_sql = " | ".join(
        f"shiftleft(nvl(get(minima, {i}), 0) & 3L, {2 * i})" for i in sketch_indices
    )
    return _with_materialized_column(line_signatures, "sketch", sketch_sql)


def _with_band_buckets(
    line_signatures: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Replace `minima` with `buckets`, one LSH bucket hash per band."""
    values = [
        f"get(minima, {i})" for i in range(similarity.bands * similarity.band_rows)
    ]
    bands = [
        values[start : start + similarity.band_rows]
        for start in range(0, len(values), similarity.band_rows)
    ]
    buckets = array(
        *[
            expr(f"xxhash64({band_idx}, {', '.join(band)})")
            for band_idx, band in enumerate(bands)
        ]
    )
    return line_signatures.withColumn("buckets", explode(array(buckets))).drop("minima")


def _value_names(similarity: LineSimilarity) -> list[str]:
    return [f"value_{i}" for i in range(similarity.bands * similarity.band_rows)]


def _with_materialized_column(df: DataFrame, name: str, expression: str) -> DataFrame:
    """Add a column that is evaluated once per row, unlike a projection, which may be inlined into each use."""
    return df.withColumn(name, expr(f"explode_outer(array({expression}))"))


def _densify_signatures(
    df: DataFrame, value_cols: list[str], band_rows: int
) -> DataFrame:
    """Fill each empty bin from the same row of another band (based on Shrivastava and Li, 2014).

    Each row probes the bands cyclically with its own stride, so that a short line's bands still differ.
    """
    df, distance = (
        df.withColumns({name: get("minima", i) for i, name in enumerate(value_cols)}),
        band_rows,
    )
    while distance < len(value_cols):
        source_cols = [
            value_cols[(i + distance * (i % band_rows * 2 + 1)) % len(value_cols)]
            for i in range(len(value_cols))
        ]
        filled = {
            target: expr(f"if({target} IS NULL, {source}, {target})")
            for target, source in zip(value_cols, source_cols)
        }
        df, distance = df.withColumns(filled), 2 * distance
    return df.withColumn("minima", array(*value_cols)).drop(*value_cols)


def _meets_threshold_sql(
    diff_size: str, similarity: LineSimilarity, sizes: str = "size(a_set) + size(b_set)"
) -> str:
    """Build a predicate that checks whether sets differing in `diff_size` shingles meet the threshold.

    Uses integer arithmetic to avoid rounding errors.
    """
    threshold_ppm = round(similarity.threshold * 1_000_000)
    return f"{1_000_000 + threshold_ppm}L * ({diff_size}) <= {1_000_000 - threshold_ppm}L * ({sizes})"


def _last_shingle_start_sql(similarity: LineSimilarity) -> str:
    return f"greatest(length(chars) - {_CHAR_BYTES * similarity.shingle_chars - 1}, 1)"


def _shingle_sql(start: str, similarity: LineSimilarity) -> str:
    return f"substring(chars, {start}, {_CHAR_BYTES * similarity.shingle_chars})"
