"""Remove exact and near-duplicate lines using a partition-based edit-distance join.

If two lines are within k edits and the shorter is split into k + 1 segments, one segment appears
unchanged in the longer, near its original position. Segments are therefore indexed by line length
and segment number, and each line probes only the substrings that could be such a segment (Li, Deng,
Wang and Feng, "Pass-Join", 2011). Exact deduplication runs first, so a frequent line is one entry.

Many distinct lines may share a segment, for example when generated from one template. Removing that
segment and their common prefix and suffix preserves the edits between them, so the remainder is
partitioned recursively. This keeps the work per line from growing with the size of its bucket.

The number of probes is cubic in k, so lines that may differ by more than a few edits are joined by
``long_lines`` instead, unless the caller sets a maximum.
"""

import math
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    array_join,
    array_position,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    crc32,
    encode,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    ltrim,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    reverse,
    sequence,
    shiftleft,
    shiftright,
    size,
    split,
    struct,
    substr,
    transform,
    xxhash64,
    zip_with,
)

from gustline.llm.arrays import byte_offsets, row_ranges
from gustline.llm.buckets import (
    find_skewed_buckets,
    label_components,
    salt_skewed_buckets,
)
from gustline.llm.corpus import (
    DOCUMENT_KEY,
    document_key,
    nest_with_document_key,
    let,
    with_optimizer_barrier,
    read_corpus,
    unnest_row,
    valid_text,
)
from gustline.llm.edit_distance import (
    SKETCH_BITS_PER_EDIT,
    banded_distance,
    compute_sketches,
)
from gustline.llm.long_lines import find_long_line_edges
from gustline.operators.joins import lookup_join, shuffle_join, skew_join
from gustline.sources.counting import has_rows
from gustline.sources.workspace import ScratchSpace, materialize

# Maximum number of indexed lines that a probe is compared with in one task.
MAX_BUCKET_LINES = 2048

_FEW_EDITS = 2
_ID_ROWS = 64
_SLICE_BYTES = 1 << 16
_POINT_BYTES = 4
_WHITE_SPACE = " \t\n\v\f\r"
# Distinct lines gain nothing from dictionary encoding, and little from a higher compression level.
_LINE_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "parquet.compression.codec.zstd.level": "1",
}


@dataclass(frozen=True)
class EditTolerance:
    """Match threshold: one edit per ``characters_per_edit`` characters of the shorter line.

    The threshold is uncapped unless ``max_edits`` is set to an integer.
    """

    max_edits: float = math.inf
    characters_per_edit: int = 10

    def __post_init__(self) -> None:
        if self.max_edits < 1 or self.characters_per_edit < 2:
            raise ValueError(
                "allow at least one edit, and at most one in two characters"
            )

    def edits(self, length: Column) -> Column:
        """Return the maximum edit distance for a pair whose shorter line has this length."""
        return least(floor(length / self.characters_per_edit), lit(self.max_edits))


def _is_non_blank(line: Column) -> Column:
    return ltrim(line, lit(_WHITE_SPACE)) != ""


def distinct_lines(docs: DataFrame) -> DataFrame:
    """Return each distinct non-blank ``line`` with its ``first`` occurrence and its ``length``.

    Partitions are sorted by length, so readers that filter on length can skip Parquet pages.
    """
    texts = docs.select(
        inline(array(struct(*document_key(), valid_text().alias("whole"))))
    )
    lines = texts.select("*", posexplode(split("whole", "\n")).alias("number", "line"))
    # The checksum resolves nearly all sort comparisons without comparing the lines themselves.
    sort_key = shiftleft(F.length("line").cast("long"), 32) + crc32(
        col("line").cast("binary")
    )
    grouped = lines.filter(_is_non_blank(col("line"))).groupBy(
        sort_key.alias("order"), "line"
    )
    deduplicated = grouped.agg(F.min(struct(*DOCUMENT_KEY, "number")).alias("first"))
    return deduplicated.select("line", "first", shiftright("order", 32).alias("length"))


def _sketch_lines(lines: DataFrame) -> DataFrame:
    """Return the ``line_id``, ``line`` and ``sketch`` of each line."""

    @arrow_udf("long")
    def line_sketch(texts: pa.Array) -> pa.Array:
        slices = row_ranges(byte_offsets(texts), _SLICE_BYTES)
        return pa.array(
            np.concatenate(
                [compute_sketches(texts[row_slice].to_pylist()) for row_slice in slices]
            )
        )

    return lines.select("line_id", "line", line_sketch("line").alias("sketch"))


def _bucket_by_length(lines: DataFrame, tolerance: EditTolerance) -> DataFrame:
    """Index each line in its own length bucket and add it as a probe to eligible shorter ones.

    Lines are encoded as fixed-width code ``points``, so a segment can be located without a scan.
    """
    encoded = lines.select(
        "line_id",
        "sketch",
        with_optimizer_barrier(encode("line", "UTF-32")).alias("points"),
    )
    rows = encoded.withColumn(
        "shorter_by", explode(lit([*range(tolerance.max_edits + 1)]))
    )
    length = _indexed_length()
    shorter_by = col("shorter_by")
    rows = rows.withColumns(
        {"bucket": length, "edits": tolerance.edits(length), "indexed": shorter_by == 0}
    )
    return rows.filter(col("edits") >= greatest(shorter_by, lit(1)))


def _indexed_length() -> Column:
    return floor(octet_length("points") / _POINT_BYTES) - col("shorter_by")


def _slice_code_points(start: Column, stop: Column | None = None) -> Column:
    num_bytes = None if stop is None else _POINT_BYTES * (stop - start)
    return substr("points", _POINT_BYTES * start + 1, num_bytes)


def _by_segment(rows: DataFrame) -> DataFrame:
    """Explode each row into one bucket per candidate segment, removing it from ``points``.

    At least one unchanged segment has no more edits than segments on either side of it, which
    bounds how far it can have shifted.
    """
    segment = col("part")
    shift = col("shift")
    edits = col("edits")
    min_shift, max_shift = (
        col("shorter_by") + sign * (edits - segment) for sign in (-1, 1)
    )
    shifts = sequence(greatest(min_shift, -segment), least(max_shift, segment))
    start, stop = (
        floor(n * _indexed_length() / (edits + 1)) + shift
        for n in (segment, segment + 1)
    )
    updated_columns = {
        "bucket": xxhash64("bucket", segment, _slice_code_points(start, stop)),
        "indexed": col("indexed") & (shift == 0),
        "points": concat(_slice_code_points(lit(0), start), _slice_code_points(stop)),
    }
    segments = rows.withColumn("part", explode(sequence(lit(0), edits)))
    return (
        segments.withColumn("shift", explode(shifts))
        .withColumns(updated_columns)
        .drop("part", "shift")
    )


def _common_prefix_length(hex_points: Column) -> Column:
    """Aggregate hex-encoded ``points`` to the length of their common prefix, in characters."""
    min_digits, max_digits = (
        split(agg_func(hex_points), "") for agg_func in (F.min, F.max)
    )
    matches = zip_with(
        min_digits, max_digits, lambda left, right: left.eqNullSafe(right)
    )
    return floor(
        (array_position(array_append(matches, False), False) - 1) / (2 * _POINT_BYTES)
    )


def _select_buckets_to_split(skewed_rows: DataFrame) -> DataFrame:
    """Return buckets worth splitting, with common prefix (``head``) and suffix (``tail``) lengths.

    Further splits produce fewer rows per line than the squared length between prefix and suffix.
    """
    hex_points = F.hex("points")
    bucket_stats = skewed_rows.groupBy("bucket").agg(
        _common_prefix_length(hex_points).alias("head"),
        _common_prefix_length(reverse(hex_points)).alias("tail"),
        F.min(_indexed_length()).alias("length"),
        F.max("edits").alias("edits"),
        count_if("indexed").alias("lines"),
    )
    trimmed_length = col("length") - col("head") - col("tail")
    should_split = (trimmed_length > col("edits")) & (
        col("lines") > trimmed_length * trimmed_length
    )
    return bucket_stats.filter(should_split).select("bucket", "head", "tail")


def _find_candidate_pairs(rows: DataFrame, skewed_buckets: DataFrame) -> DataFrame:
    """Return the id pairs ``a < b`` of lines that share a bucket and have similar sketches."""
    index = rows.filter("indexed").selectExpr(
        "bucket", "line_id AS a", "sketch AS own", "edits"
    )
    probes = rows.selectExpr("bucket", "line_id AS b", "sketch")
    probes, index = salt_skewed_buckets(probes, index, skewed_buckets, "a")
    has_similar_sketch = expr("bit_count(own ^ sketch)") <= SKETCH_BITS_PER_EDIT * col(
        "edits"
    )
    pairs = shuffle_join(probes, index, ["bucket", "piece"]).filter(
        has_similar_sketch & expr("a != b")
    )
    return pairs.selectExpr("least(a, b) AS a", "greatest(a, b) AS b")


def _candidates(
    lines: DataFrame,
    tolerance: EditTolerance,
    max_bucket_lines: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return candidate pairs of line ids, a superset of the matching pairs."""
    rows = _bucket_by_length(lines, tolerance)
    candidate_dfs = []
    while True:
        rows = _by_segment(rows)
        skewed_buckets = scratch.write(
            find_skewed_buckets(rows.filter("indexed"), max_bucket_lines), "crowded"
        )
        if not has_rows(skewed_buckets):
            return reduce(
                DataFrame.union,
                candidate_dfs,
                _find_candidate_pairs(rows, skewed_buckets),
            ).distinct()
        skewed_rows = scratch.write(
            lookup_join(rows, skewed_buckets, ["bucket"], "semi"), "overflow"
        )
        buckets_to_split = scratch.write(_select_buckets_to_split(skewed_rows), "cuts")
        candidate_dfs.append(
            _find_candidate_pairs(
                lookup_join(rows, buckets_to_split, ["bucket"], "anti"), skewed_buckets
            )
        )
        trimmed_points = _slice_code_points(
            col("head"), _indexed_length() + col("shorter_by") - col("tail")
        )
        trimmed_rows = lookup_join(
            skewed_rows, buckets_to_split, ["bucket"]
        ).withColumn("points", trimmed_points)
        rows = trimmed_rows.drop("head", "tail")


def _find_segment_edges(
    lines: DataFrame,
    tolerance: EditTolerance,
    max_bucket_lines: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Compute ``similar_lines`` for a tolerance with a finite ``max_edits``."""
    max_edits = tolerance.max_edits

    @arrow_udf("int")
    def edit_distance(left: pa.Array, right: pa.Array) -> pa.Array:
        pairs = zip(left.to_pylist(), right.to_pylist(), strict=True)
        distances = [
            banded_distance(*sorted(pair, key=len), max_edits) for pair in pairs
        ]
        return pa.array(distances, pa.int32())

    lines = scratch.write(_sketch_lines(lines), "sketched")
    pairs = scratch.write(
        _candidates(lines, tolerance, max_bucket_lines, scratch), "candidates"
    )
    candidate_ids = pairs.select(explode(array("a", "b")).alias("line_id")).distinct()
    texts = lookup_join(
        lines.select("line_id", "line"), candidate_ids, ["line_id"], "semi"
    )
    texts = scratch.write(texts, "candidate-lines")
    for side in "ab":
        pairs = skew_join(pairs, texts.toDF(side, f"{side}_line"), [side])
    allowed_edits = tolerance.edits(least(F.length("a_line"), F.length("b_line")))
    scored_pairs = pairs.withColumn(
        "distance", with_optimizer_barrier(edit_distance("a_line", "b_line"))
    )
    return scored_pairs.filter(col("distance") <= allowed_edits).select(
        "a", "b", "distance"
    )


def similar_lines(
    lines: DataFrame,
    tolerance: EditTolerance = EditTolerance(),
    max_bucket_lines: int = MAX_BUCKET_LINES,
    every_pair: bool = True,
) -> DataFrame:
    """Return the id pairs ``a < b`` and edit ``distance`` of near-duplicate lines.

    ``lines`` is the materialized output of ``distinct_lines`` with a unique ``line_id``. Without
    ``every_pair``, transitively connected pairs may be omitted; connected components are unchanged.
    """
    with ScratchSpace(lines.sparkSession) as scratch:
        if math.isfinite(tolerance.max_edits):
            edges = _find_segment_edges(lines, tolerance, max_bucket_lines, scratch)
        else:
            characters_per_edit = tolerance.characters_per_edit
            capped_tolerance = replace(tolerance, max_edits=_FEW_EDITS)
            long_line_threshold = (_FEW_EDITS + 1) * characters_per_edit
            short_lines = lines.filter(col("length") < long_line_threshold + _FEW_EDITS)
            long_line_edges = find_long_line_edges(
                lines, characters_per_edit, long_line_threshold, every_pair, scratch
            )
            edges = (
                _find_segment_edges(
                    short_lines, capped_tolerance, max_bucket_lines, scratch
                )
                .union(long_line_edges)
                .distinct()
            )
        return materialize(edges, "similar-lines")


def _kept_line_numbers(
    docs: DataFrame, tolerance: EditTolerance, max_bucket_lines: int
) -> DataFrame:
    """Return, per document key, the ``numbers`` of the lines that occur first in their cluster."""
    with ScratchSpace(docs.sparkSession) as scratch:
        lines_with_ids = distinct_lines(docs).withColumn(
            "line_id", monotonically_increasing_id()
        )
        lines = scratch.write(lines_with_ids, "lines", **_LINE_OPTIONS)
        first_occurrences = lines.select(col("line_id").alias("node"), "first")
        components = label_components(
            similar_lines(lines, tolerance, max_bucket_lines, every_pair=False)
        )
        members = lookup_join(first_occurrences, components, ["node"])
        representatives = members.groupBy("component").agg(
            F.min("first").alias("first")
        )
        singletons = lookup_join(first_occurrences, components, ["node"], "anti")
        retained_lines = singletons.select("first.*").unionByName(
            representatives.select("first.*")
        )
        by_document = retained_lines.repartition(*DOCUMENT_KEY).groupBy(*DOCUMENT_KEY)
        return materialize(
            by_document.agg(collect_list("number").alias("numbers")), "kept-lines"
        )


def remove_repeated_lines(
    docs: DataFrame,
    tolerance: EditTolerance = EditTolerance(),
    max_bucket_lines: int = MAX_BUCKET_LINES,
) -> DataFrame:
    """Add the deduplicated ``kept_text`` and zero-based ``removed_lines`` numbers to each row.

    Text is split on line feeds. Lines that match, directly or transitively, form a cluster, and
    only its first line in the document with the lowest ``doc_id`` is kept. Null ids sort last, and
    ties are broken by a hash of the text. Rows with the same id and text count as one document and
    get the same result. Blank lines are always kept, null text is treated as empty, and long lines
    are not truncated. Empty input gives empty output; existing output columns are overwritten.
    """

    def drop_duplicate_lines(lines: Column) -> Column:
        all_numbers = sequence(lit(0), size(lines) - 1)
        removal_candidates = array_except(all_numbers, coalesce("numbers", array()))

        def build_result(removed_numbers: Column) -> Column:
            retained_lines = transform(
                array_except(all_numbers, removed_numbers), lambda number: lines[number]
            )
            return struct(
                array_join(retained_lines, "\n").alias("kept"),
                removed_numbers.alias("removed"),
            )

        return let(
            F.filter(removal_candidates, lambda number: _is_non_blank(lines[number])),
            build_result,
        )

    retained_numbers = _kept_line_numbers(docs, tolerance, max_bucket_lines)
    # Hot key detection scans every text, and hot keys can only occur if many rows share an id.
    skewed_ids = find_skewed_buckets(
        nest_with_document_key(docs).select(col("doc_key").alias("bucket")), _ID_ROWS
    )
    join_func = skew_join if has_rows(skewed_ids) else shuffle_join
    rows = join_func(
        nest_with_document_key(docs), retained_numbers, DOCUMENT_KEY, "left"
    ).select("*", "row.text")
    deduplicated = rows.select(
        "row", inline(array(let(split(valid_text(), "\n"), drop_duplicate_lines)))
    )
    return unnest_row(deduplicated, kept_text=col("kept"), removed_lines=col("removed"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that duplicate an earlier corpus line, allowing one edit per ten characters."""
    return remove_repeated_lines(
        read_corpus(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        size("removed_lines").cast("long").alias("n_removed"),
        "removed_lines",
        col("kept_text").alias("text"),
    )
