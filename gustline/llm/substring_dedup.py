"""Find and remove long repeated substrings with a distributed sparse suffix array.

1. Split each text into segments around anchors (``anchors``). Identical windows have identical
   anchors, so the suffix array is partitioned into independent buckets, one per anchor string.
2. Count anchors by hash. A bucket with a single suffix has no LCP interval and is skipped.
3. Deduplicate segments, and split buckets with too many distinct segments on additional bytes.
4. Sort each bucket and scan its LCP interval tree for maximal repeats (``suffix_array``).

Hashes only determine which segments are compared; repeats are always verified on the actual bytes.
"""

import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import chain, groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    btrim,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    floor,
    greatest,
    is_valid_utf8,
    least,
    lit,
    make_valid_utf8,
    min_by,
    octet_length,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    substr,
    transform,
    when,
    xxhash64,
    zip_with,
)

from gustline.llm.anchors import MIN_WINDOW_BYTES, compute_segments
from gustline.llm.arrays import byte_offsets, row_ranges
from gustline.llm.buckets import find_skewed_buckets
from gustline.llm.corpus import (
    DOCUMENT_KEY,
    document_key,
    nest_with_document_key,
    let,
    read_corpus,
    text_bytes,
    unnest_row,
)
from gustline.llm.suffix_array import Repeat, maximal_repeats
from gustline.operators.joins import lookup_join, skew_join
from gustline.sources.counting import has_rows
from gustline.sources.workspace import ScratchSpace, materialize

MIN_REPEAT_BYTES = 200
# Maximum number of distinct segments per suffix array.
MAX_BUCKET_SEGMENTS = 512

_BANDS = 6
_SLICE_BYTES = 2 << 20
_OUTPUT_BATCH_ROWS = 10_000
_SEGMENT_KEY = ["bucket", "anchor", "digest"]
_MATCH_SCHEMA = (
    "bucket long, anchor long, digest long, first long, stop long, piece binary"
)

Segment = tuple[bytes, int]
# Segment index within its bucket, start and stop byte offsets, and optional substring digest.
RepeatMatch = tuple[int, int, int, bytes | None]
MatchExtractor = Callable[[list[Segment], Iterable[Repeat]], Iterable[RepeatMatch]]


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in row_ranges(byte_offsets(batch["data"]), _SLICE_BYTES):
            yield batch[rows]


def _flatten_segment_arrays(
    docs: pa.RecordBatch, doc_arrays: list[dict[str, np.ndarray]]
) -> dict:
    """Concatenate the per-document arrays into columns, adding the document key to each row."""
    doc_indices = np.repeat(
        np.arange(len(doc_arrays)), [len(arrays["bucket"]) for arrays in doc_arrays]
    )
    columns = {
        name: np.concatenate([arrays[name] for arrays in doc_arrays])
        for name in doc_arrays[0]
    }
    return {name: docs[name].take(doc_indices) for name in DOCUMENT_KEY} | columns


def _list_anchors(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for docs in _slice_batches(batches):
        doc_arrays = []
        for data in docs["data"].to_pylist():
            segments = compute_segments(data, window)
            count = len(segments.bucket)
            index_columns = {"number": np.arange(count), "total": np.full(count, count)}
            doc_arrays.append(
                {"bucket": segments.bucket, "copies": segments.copies} | index_columns
            )
        yield pa.record_batch(_flatten_segment_arrays(docs, doc_arrays))


def _find_singleton_anchors(texts: DataFrame, window: int) -> DataFrame:
    """Return each document's singleton segment indices (``lone``) and an ``all_lone`` flag.

    A bucket with a single suffix identifies its document, so the counts need not be joined back.
    """
    anchors = texts.mapInArrow(
        partial(_list_anchors, window=window),
        "doc_key long, text_key long, bucket long, copies long, number long, total long",
    )
    buckets = anchors.groupBy("bucket").agg(
        F.sum("copies").alias("suffixes"),
        *(F.min(name).alias(name) for name in [*DOCUMENT_KEY, "number", "total"]),
    )
    # A document's anchors are spread across partitions, so map-side aggregation would not help.
    singletons = buckets.filter("suffixes = 1").repartition(*DOCUMENT_KEY)
    return singletons.groupBy(*DOCUMENT_KEY).agg(
        collect_list("number").alias("lone"),
        (F.count("*") == F.min("total")).alias("all_lone"),
    )


def _extract_segments(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for docs in _slice_batches(batches):
        doc_arrays, contents = [], []
        for data, singletons in zip(
            docs["data"].to_pylist(), docs["lone"].to_pylist(), strict=True
        ):
            segments = compute_segments(data, window)
            shared_indices = np.delete(np.arange(len(segments.start)), singletons or [])
            arrays = {
                name: values[shared_indices]
                for name, values in segments._asdict().items()
            }
            stops = arrays["start"] + arrays["windows"] + (window - 1)
            contents += [
                data[start:stop]
                for start, stop in zip(arrays["start"], stops, strict=True)
            ]
            doc_arrays.append(arrays)
        yield pa.record_batch(
            _flatten_segment_arrays(docs, doc_arrays)
            | {"data": pa.array(contents, pa.binary())}
        )


def _shared_segments(docs: DataFrame, window: int, scratch: ScratchSpace) -> DataFrame:
    """Return every segment occurrence, with its bytes, from buckets with more than one suffix."""
    texts = docs.filter(octet_length("text") >= window).select(
        *document_key(), text_bytes().alias("data")
    )
    singletons = scratch.write(_find_singleton_anchors(texts, window), "lone-anchors")
    candidates = skew_join(texts, singletons, DOCUMENT_KEY, "left").filter(
        "all_lone IS NOT TRUE"
    )
    segments = candidates.mapInArrow(
        partial(_extract_segments, window=window),
        "doc_key long, text_key long, start long, windows long, anchor long, bucket long, "
        "copies long, data binary",
    )
    hashed = segments.withColumnRenamed("windows", "period").withColumn(
        "digest", xxhash64("data")
    )
    return scratch.write(hashed, "segments")


def _split_into_bands(segments: DataFrame, window: int, width: int) -> DataFrame:
    """Split segments into bands of ``width`` by the offset from each window's start to the anchor.

    All windows in a band share ``window - width + 1`` bytes, which are hashed into its new bucket
    key. At a width of 1 that is the whole window, so splitting always terminates.
    """
    max_offset, band = col("anchor"), col("band")
    min_offset = max_offset - (octet_length("data") - window)
    bands = sequence(floor(min_offset / width), floor(max_offset / width))
    band_max = least(max_offset, (band + 1) * width - 1)
    band_min = greatest(min_offset, band * width)
    shared_bytes = substr(
        "data", max_offset - band * width + 1, lit(window - width + 1)
    )
    updated_columns = {
        "bucket": xxhash64("bucket", band, shared_bytes),
        "start": col("start") + max_offset - band_max,
        "anchor": band_max,
        "data": substr("data", max_offset - band_max + 1, window + band_max - band_min),
    }
    banded = segments.withColumn("band", explode(bands)).withColumns(updated_columns)
    return banded.drop("band").withColumn("digest", xxhash64("data"))


def _split_oversized_buckets(
    segments: DataFrame, window: int, max_bucket_size: int, scratch: ScratchSpace
) -> DataFrame:
    """Split buckets to at most ``max_bucket_size`` distinct segments, preserving all windows."""
    completed, width = segments.limit(0), window
    while width > 1:
        distinct_keys = segments.select(*_SEGMENT_KEY).distinct()
        skewed_buckets = scratch.write(
            find_skewed_buckets(distinct_keys, max_bucket_size), "crowded"
        )
        if not has_rows(skewed_buckets):
            break
        completed = completed.unionByName(
            lookup_join(segments, skewed_buckets, ["bucket"], "anti")
        )
        width = max(width // _BANDS, 1)
        skewed_segments = lookup_join(segments, skewed_buckets, ["bucket"], "semi")
        segments = scratch.write(
            _split_into_bands(skewed_segments, window, width), "bands"
        )
    return completed.unionByName(segments)


def _scan_bucket(
    rows: list[tuple], window: int, report: MatchExtractor
) -> Iterator[tuple]:
    # Add segments with multiple occurrences twice, so each forms an LCP interval with itself.
    entries = rows + [row for row in rows if row[-1] > 1]
    segments = [(data, anchor) for _, anchor, _, data, _ in entries]
    for index, *match_fields in report(segments, maximal_repeats(segments, window)):
        if index < len(rows):
            yield *rows[index][: len(_SEGMENT_KEY)], *match_fields


def _scan_buckets(
    batches: Iterator[pa.RecordBatch], window: int, report: MatchExtractor
) -> Iterator[pa.RecordBatch]:
    rows = chain.from_iterable(
        zip(*batch.to_pydict().values(), strict=True) for batch in batches
    )
    matches = chain.from_iterable(
        _scan_bucket(list(bucket), window, report)
        for _, bucket in groupby(rows, itemgetter(0))
    )
    while output_rows := list(islice(matches, _OUTPUT_BATCH_ROWS)):
        *int_columns, digests = zip(*output_rows, strict=True)
        columns = [
            *(pa.array(c, pa.int64()) for c in int_columns),
            pa.array(digests, pa.binary()),
        ]
        yield pa.record_batch(columns, [*_SEGMENT_KEY, "first", "stop", "piece"])


def _find_repeat_matches(
    docs: DataFrame,
    window: int,
    max_bucket_size: int,
    report: MatchExtractor,
    scratch: ScratchSpace,
) -> DataFrame:
    """Extract each bucket's matches with ``report`` and join them to every segment occurrence."""
    if window < MIN_WINDOW_BYTES:
        raise ValueError(f"repeats must be at least {MIN_WINDOW_BYTES} bytes long")
    segments = _split_oversized_buckets(
        _shared_segments(docs, window, scratch), window, max_bucket_size, scratch
    )
    deduplicated = segments.groupBy(*_SEGMENT_KEY, "data").agg(
        F.sum("copies").alias("copies")
    )
    buckets = deduplicated.repartition("bucket").sortWithinPartitions("bucket")
    matches = buckets.mapInArrow(
        partial(_scan_buckets, window=window, report=report), _MATCH_SCHEMA
    )
    return skew_join(
        segments.drop("data"), scratch.write(matches, "repeats"), _SEGMENT_KEY
    )


def _covered_ranges(
    segments: list[Segment], repeats: Iterable[Repeat]
) -> Iterator[RepeatMatch]:
    """Yield the union of each segment's repeats: a single range, as they all touch its anchor."""
    extents: dict[int, tuple[int, int]] = {}
    for left, right, members in repeats:
        for member in members:
            max_left, max_right = extents.get(member, (0, 0))
            extents[member] = max(max_left, left), max(max_right, right)
    for member, (max_left, max_right) in extents.items():
        _, anchor = segments[member]
        yield member, anchor - max_left, anchor + max_right, None


def _occurrences(
    segments: list[Segment], repeats: Iterable[Repeat]
) -> Iterator[RepeatMatch]:
    """Yield every occurrence of each repeat, identified by the SHA-256 digest of its bytes."""
    for left, right, members in repeats:
        data, anchor = segments[members[0]]
        digest = hashlib.sha256(data[anchor - left : anchor + right]).digest()
        for member in members:
            _, anchor = segments[member]
            yield member, anchor - left, anchor + right, digest


def _group_overlapping_ranges(ranges: DataFrame, *partition_cols: str) -> DataFrame:
    """Give overlapping or adjacent ``start`` to ``stop`` ranges in a partition one ``run`` id."""
    window_spec = Window.partitionBy(*partition_cols).orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = ranges.withColumn("opens", col("start") > prev_max_stop)
    return flagged.withColumn("run", count_if("opens").over(window_spec)).drop("opens")


def _merge_overlapping_repeats(occurrences: DataFrame) -> DataFrame:
    """Merge fragments that overlap in all occurrences into repeats keyed by the first ``piece``."""
    first_occurrence = F.min(struct(*DOCUMENT_KEY, "place"))
    first_offsets = occurrences.groupBy("piece").agg(
        first_occurrence["place"].alias("start")
    )
    offset_hash = xxhash64(*DOCUMENT_KEY, col("place") - col("start")).cast(
        "decimal(20)"
    )
    fragments = (
        skew_join(occurrences, first_offsets, ["piece"])
        .groupBy("piece", "start", (col("start") + col("size")).alias("stop"))
        .agg(F.sum(offset_hash).alias("pattern"), F.count("*").alias("n_occurrences"))
    )
    runs = _group_overlapping_ranges(fragments, "pattern").groupBy(
        "pattern", "run", "n_occurrences"
    )
    return runs.agg(
        min_by("piece", "start").alias("piece"),
        xxhash64("pattern", F.min("start")).alias("repeat_id"),
        (F.max("stop") - F.min("start")).alias("n_bytes"),
    )


def repeat_groups(
    docs: DataFrame,
    min_bytes: int = MIN_REPEAT_BYTES,
    max_bucket_size: int = MAX_BUCKET_SEGMENTS,
) -> DataFrame:
    """Return one row per occurrence of each repeated substring of at least ``min_bytes``.

    The columns are ``repeat_id``, ``n_bytes``, ``n_occurrences``, ``doc_id`` and the byte offset
    ``start``. A bucket only finds the part of a long repeat that its segments cover, so fragments
    that overlap in all their occurrences are merged. A group therefore extends until its
    occurrences diverge, or well into a passage that has additional occurrences and its own group.
    Edge cases are handled as in ``remove_repeats``.
    """
    with ScratchSpace(docs.sparkSession) as scratch:
        matches = _find_repeat_matches(
            docs, min_bytes, max_bucket_size, _occurrences, scratch
        )
        exploded = matches.withColumn(
            "copy", explode(sequence(lit(0), col("copies") - 1))
        )
        occurrences = exploded.selectExpr(
            "piece",
            *DOCUMENT_KEY,
            "start + first + copy * period AS place",
            "stop - first AS size",
        )
        occurrences = scratch.write(occurrences, "places")
        doc_ids = docs.select(*document_key(), "doc_id").distinct()
        groups = scratch.write(
            skew_join(occurrences, _merge_overlapping_repeats(occurrences), ["piece"]),
            "groups",
        )
        columns = ["repeat_id", "n_bytes", "n_occurrences", "doc_id", "place AS start"]
        return materialize(
            skew_join(groups, doc_ids, DOCUMENT_KEY).selectExpr(*columns), "repeats"
        )


def _repeated_spans(docs: DataFrame, window: int, max_bucket_size: int) -> DataFrame:
    """Return the sorted maximal ``spans`` of repeated bytes for each document key with repeats."""
    with ScratchSpace(docs.sparkSession) as scratch:
        ranges = _find_repeat_matches(
            docs, window, max_bucket_size, _covered_ranges, scratch
        ).selectExpr(
            *DOCUMENT_KEY,
            "start + first AS start",
            "start + stop + (copies - 1) * period AS stop",
        )
        runs = _group_overlapping_ranges(ranges.distinct(), *DOCUMENT_KEY).groupBy(
            *DOCUMENT_KEY, "run"
        )
        spans = runs.agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
        sorted_spans = sort_array(collect_list(struct("start", "stop"))).alias("spans")
        return materialize(spans.groupBy(*DOCUMENT_KEY).agg(sorted_spans), "spans")


def _split_around_spans(data: Column, spans: Column) -> Column:
    """Return the parts of ``data`` outside ``spans`` as strings, without UTF-8 validation."""
    starts = array_prepend(spans["stop"], lit(0).cast("long"))
    stops = array_append(spans["start"], octet_length(data).cast("long"))
    return zip_with(
        starts,
        stops,
        lambda start, stop: substr(data, start + 1, stop - start).cast("string"),
    )


def _trim_partial_characters(piece: Column) -> Column:
    """Trim incomplete UTF-8 sequences from both ends of ``piece``."""
    trimmed = btrim(make_valid_utf8(piece), lit("\N{REPLACEMENT CHARACTER}"))
    return when(is_valid_utf8(piece), piece).otherwise(trimmed)


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_REPEAT_BYTES,
    max_bucket_size: int = MAX_BUCKET_SEGMENTS,
) -> DataFrame:
    """Return ``docs`` with ``removed_spans``, ``kept_bytes`` and ``kept_text`` added.

    A byte is removed if it is part of a substring of ``min_bytes`` that also occurs elsewhere, in
    the same text or another; all occurrences are removed. The spans are maximal byte ranges from
    ``start`` to ``stop``. ``kept_text`` is ``kept_bytes`` without incomplete UTF-8 sequences.

    Null text is treated as empty, and a text shorter than ``min_bytes`` is unchanged. Long texts
    are searched in full. Ids may be null or non-unique, and a duplicate row counts as another copy
    of its text. Empty input gives empty output. Input columns with any of the three output names
    are overwritten.
    """
    spans = _repeated_spans(docs, min_bytes, max_bucket_size)
    joined = skew_join(
        nest_with_document_key(docs), spans, DOCUMENT_KEY, "left"
    ).select("row", "row.text", coalesce("spans", array()).alias("spans"))
    pieces = let(text_bytes(), lambda data: _split_around_spans(data, col("spans")))
    return unnest_row(
        joined.withColumn("pieces", pieces),
        removed_spans=col("spans"),
        kept_bytes=array_join("pieces", "").cast("binary"),
        kept_text=array_join(transform("pieces", _trim_partial_characters), ""),
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics on repeats of 200+ bytes and the remaining bytes' SHA-256."""
    deduplicated = remove_repeats(read_corpus(spark, data_dir).select("doc_id", "text"))
    n_bytes = octet_length(text_bytes()).cast("long")
    return deduplicated.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - octet_length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )
