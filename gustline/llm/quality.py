"""Quality filters based on how far a document's characters and words diverge from its language.

Each document has two histograms: one over character classes and one over the language's most
common words. Both are compared with the language's reference distribution using the
Jensen-Shannon distance. Everything uses built-in Spark functions, and each document is evaluated
in the task that reads it, so only partial counts for the references are shuffled. Word weights are
first aggregated by hash slot to keep the long tail of rare words out of the shuffle.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_position,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    desc,
    explode,
    get,
    greatest,
    inline,
    isnotnull,
    least,
    length,
    lit,
    log2,
    median,
    pmod,
    posexplode,
    regexp_count,
    regexp_replace,
    replace,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from gustline.llm.corpus import (
    WORD_CHARACTER,
    let,
    with_optimizer_barrier,
    read_corpus,
    unnest_row,
    valid_text,
    split_words,
)
from gustline.operators.joins import lookup_join, shuffle_join
from gustline.sources.counting import has_rows
from gustline.sources.workspace import ScratchSpace, materialize

SYMBOLS = "#*$%&|<>"
# Lowercase and caseless letters, uppercase letters, basic punctuation and digits. There are two
# implicit classes: whitespace before these, and all other characters after them.
CHARACTER_CLASSES = (r"\p{Ll}\p{Lo}\p{M}", r"\p{L}", r".,;:'\-", r"\p{N}")
WINDOW_WORDS = 8

# Shares are summed and ranked as integers so that references do not depend on task order.
_SHARE_STEPS = 2000
_DOCUMENT_WEIGHT = 1_000_000

# Hash slots per language, and the number of top slots searched first per common word.
# Both affect only the cost of the search, never its result.
WORD_SLOTS = 1 << 12
_SLOTS_PER_COMMON_WORD = 2


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must meet to pass the quality filter."""

    min_words: int = 20
    max_repeat_percent: int = 30
    max_character_distance: float = 0.15
    max_word_distance: float = 0.25
    # Minimum sample sizes: shorter texts and languages with fewer documents skip that distance check.
    min_histogram_characters: int = 100
    min_histogram_words: int = 50
    min_reference_documents: int = 5
    # Thresholds are relaxed by this multiple of the divergence expected from sampling noise.
    noise_allowance: float = 3.0
    common_words: int = 16


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _normalize_counts(counts: Column) -> Column:
    def normalize(values: Column) -> Column:
        return let(
            _array_sum(values), lambda n: transform(values, lambda k: try_divide(k, n))
        )

    return let(counts, normalize)


def jensen_shannon(counts: Column, reference: Column) -> Column:
    """Return the Jensen-Shannon distance (0 to 1), or null if either histogram is null or all zero."""

    def term(p: Column, q: Column) -> Column:
        return (
            sum(when(x == 0, 0.0).otherwise(x * log2(2 * x / (p + q))) for x in (p, q))
            / 2
        )

    return sqrt(
        F.abs(
            _array_sum(
                zip_with(_normalize_counts(counts), _normalize_counts(reference), term)
            )
        )
    )


def _character_counts(text: Column) -> Column:
    """Count characters by class, stripping each class in turn so later regexes scan less text."""

    def count_classes(
        original: Column, stripped: Column, classes: tuple[str, ...]
    ) -> Column:
        def build_counts(rest: Column) -> Column:
            rest_counts = array(length(rest))
            if classes:
                rest_counts = count_classes(
                    rest, regexp_replace(rest, f"[{classes[0]}]+", ""), classes[1:]
                )
            return concat(array(length(original) - length(rest)), rest_counts)

        return let(stripped, build_counts)

    without_whitespace = regexp_replace(replace(text, lit(" ")), r"[\x09-\x0D]", "")
    return count_classes(text, without_whitespace, CHARACTER_CLASSES)


def _word_counts(words: Column, common_words: Column) -> Column:
    """Return the count of each of ``common_words``, followed by the total for all other words."""

    def build_counts(hits: Column) -> Column:
        counts = transform(
            common_words, lambda _, i: size(hits) - size(array_remove(hits, i + 1))
        )
        return concat(counts, array(size(words) - size(hits)))

    ranks = transform(
        words, lambda word: array_position(common_words, word).cast("int")
    )
    return let(array_remove(ranks, 0), build_counts)


def _count_duplicates(values: Column) -> Column:
    return let(values, lambda arr: size(arr) - size(array_distinct(arr)))


def _count_repeated_window_words(words: Column) -> Column:
    """Count the words covered by ``WINDOW_WORDS``-word windows that occur more than once."""
    starts = sequence(lit(0), size(words) - WINDOW_WORDS)

    def get_window(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(WINDOW_WORDS)]

    def build_entry(start: Column) -> Column:
        return struct(
            concat_ws(" ", *get_window(start)).alias("words"), start.alias("start")
        )

    def find_repeated_starts(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["words"].isin(
                *(get(sorted_entries, i + step)["words"] for step in (-1, 1))
            )

        return sort_array(F.filter(sorted_entries, is_duplicate)["start"])

    def count_covered(offsets: Column) -> Column:
        width = lit(WINDOW_WORDS)
        return _array_sum(
            transform(offsets, lambda pos, i: least(get(offsets, i + 1) - pos, width))
        )

    exact_count = let(
        let(sort_array(transform(starts, build_entry)), find_repeated_starts),
        count_covered,
    )
    # Fast path: if hashes of every second word are distinct, so are the windows. Most texts skip the sort.
    all_distinct = (
        _count_duplicates(
            transform(starts, lambda pos: xxhash64(*get_window(pos)[::2]))
        )
        == 0
    )
    return (
        when(size(words) <= WINDOW_WORDS, 0)
        .when(all_distinct, 0)
        .otherwise(exact_count)
    )


def _tokenize_documents(docs: DataFrame) -> DataFrame:
    """Return the input as a ``row`` struct plus ``lang``, ``text`` and ``words``, each computed once."""
    tokenized = let(
        valid_text(), lambda t: struct(t.alias("text"), split_words(t).alias("words"))
    )
    lang = col("lang").cast("string").alias("lang")
    return docs.select(struct("*").alias("row"), lang, inline(array(tokenized)))


def _character_references(docs: DataFrame, rules: QualityRules) -> DataFrame:
    texts = docs.filter(length("text") >= max(rules.min_histogram_characters, 1))
    shares = texts.select(
        "lang", posexplode(_normalize_counts(let(valid_text(), _character_counts)))
    )
    medians = shares.groupBy("lang", "pos").agg(
        (median(F.round(col("col") * _SHARE_STEPS)) / _SHARE_STEPS).alias("share"),
        F.count("*").alias("documents"),
    )
    eligible = medians.filter(col("documents") >= rules.min_reference_documents)
    ordered_shares = sort_array(collect_list(struct("pos", "share")))["share"]
    return eligible.groupBy("lang").agg(ordered_shares.alias("character_shares"))


def _explode_weighted_words(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """Return one row per ``word`` occurrence, with its ``lang``, ``weight`` and hash ``slot``."""
    texts = docs.select(
        "lang", with_optimizer_barrier(split_words(valid_text())).alias("words")
    )
    weight = ceil(_DOCUMENT_WEIGHT / size("words"))
    weighted = texts.filter(size("words") >= max(rules.min_words, 1)).withColumn(
        "weight", weight
    )
    words = weighted.select("lang", "weight", explode("words").alias("word"))
    # Hash language and slot into a single integer, the cheapest join key.
    return words.withColumn(
        "slot", xxhash64("lang", pmod(xxhash64("word"), WORD_SLOTS))
    )


def _slot_weights(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """Return the total ``weight`` of each ``slot`` and its ``rank`` within its language."""
    slots = (
        _explode_weighted_words(docs, rules)
        .groupBy("lang", "slot")
        .agg(F.sum("weight").alias("weight"))
    )
    rank_window = Window.partitionBy("lang").orderBy(desc("weight"))
    return slots.withColumn("rank", F.rank().over(rank_window))


def _word_weights(docs: DataFrame, slots: DataFrame, rules: QualityRules) -> DataFrame:
    """Return the total ``weight`` of each ``word`` that hashes to one of ``slots``."""
    words = lookup_join(_explode_weighted_words(docs, rules), slots, ["slot"], "semi")
    return words.groupBy("lang", "word").agg(F.sum("weight").alias("weight"))


def _common_words(
    docs: DataFrame, slots: DataFrame, rules: QualityRules, scratch: ScratchSpace
) -> DataFrame:
    """Return the exact top-k words of each language, with their ``weight`` and ``rank``.

    The top slots are searched first. A slot's weight is an upper bound for its words, so other slots
    are searched only if they reach the lowest weight found, as in a language without frequent words.
    """

    def select_top_k(weights: DataFrame) -> DataFrame:
        rank = row_number().over(
            Window.partitionBy("lang").orderBy(desc("weight"), "word")
        )
        return weights.withColumn("rank", rank).filter(
            col("rank") <= rules.common_words
        )

    is_top_slot = col("rank") <= _SLOTS_PER_COMMON_WORD * rules.common_words
    top_words = scratch.write(
        select_top_k(_word_weights(docs, slots.filter(is_top_slot), rules)), "words"
    )
    cutoffs = top_words.groupBy("lang").agg(F.min("weight").alias("last_weight"))
    candidate_slots = shuffle_join(
        slots.filter(~is_top_slot), cutoffs, ["lang"]
    ).filter("weight >= last_weight")
    if not has_rows(candidate_slots):
        return top_words
    docs_to_rescan = lookup_join(
        docs, candidate_slots.select("lang").distinct(), ["lang"], "semi"
    )
    candidate_words = _word_weights(docs_to_rescan, candidate_slots, rules)
    return select_top_k(top_words.drop("rank").unionByName(candidate_words).distinct())


def _word_references(
    docs: DataFrame, rules: QualityRules, scratch: ScratchSpace
) -> DataFrame:
    slots = scratch.write(_slot_weights(docs, rules), "slots")
    ranked_words = sort_array(collect_list(struct("rank", "word", "weight")))
    top_words = (
        _common_words(docs, slots, rules, scratch)
        .groupBy("lang")
        .agg(ranked_words.alias("top"))
    )
    totals = slots.groupBy("lang").agg(F.sum("weight").alias("total"))
    other_weight = array(col("total") - _array_sum(col("top.weight")))
    return shuffle_join(top_words, totals, ["lang"]).select(
        "lang",
        col("top.word").alias("common_words"),
        _normalize_counts(concat("top.weight", other_weight)).alias("word_shares"),
    )


def language_references(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute ``character_shares``, ``common_words`` and ``word_shares`` for each ``lang``.

    References use all documents long enough to evaluate and are robust to low-quality ones:
    character shares are medians across documents, and word shares weight every document equally.
    The last word share covers all other words. The result is computed eagerly and materialized
    in the shared directory.
    """
    labelled = docs.select(col("lang").cast("string"), "text").filter(isnotnull("lang"))
    character_refs = _character_references(labelled, rules)
    with ScratchSpace(docs.sparkSession) as scratch:
        word_refs = _word_references(labelled, rules, scratch)
        return materialize(
            shuffle_join(character_refs, word_refs, ["lang"]), "references"
        )


def _quality_metrics() -> Column:
    """Build a struct of counts and distances from ``text``, ``words`` and the language reference."""
    text, words = col("text"), col("words")
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_CHARACTER))
    counts = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": regexp_count(text, lit(f"[{SYMBOLS}]")),
        "n_dup_lines": _count_duplicates(lines),
        "n_repeat_words": _count_repeated_window_words(words),
    }
    word_counts = _word_counts(words, col("common_words"))
    return struct(
        *(count.cast("long").alias(name) for name, count in counts.items()),
        jensen_shannon(_character_counts(text), col("character_shares")).alias(
            "char_distance"
        ),
        jensen_shannon(word_counts, col("word_shares")).alias("word_distance"),
    )


def _diverges_from_reference(rules: QualityRules) -> Column:
    def exceeds_threshold(distance_col: str, threshold: float, n_bins: int) -> Column:
        # Expected divergence of a sample from its own distribution, in bits. Characters within a
        # word are not independent, so both histograms use the word count as the sample size.
        noise = (n_bins - 1) / (8 * math.log(2) * greatest("n_words", lit(1)))
        adjusted_threshold = sqrt(threshold**2 + rules.noise_allowance * noise)
        return coalesce(col(distance_col) > adjusted_threshold, lit(False))

    n_char_bins = len(CHARACTER_CLASSES) + 2
    n_word_bins = rules.common_words + 1
    is_char_outlier = exceeds_threshold(
        "char_distance", rules.max_character_distance, n_char_bins
    )
    is_word_outlier = exceeds_threshold(
        "word_distance", rules.max_word_distance, n_word_bins
    )
    return (is_char_outlier & (col("word_chars") >= rules.min_histogram_characters)) | (
        is_word_outlier & (col("n_words") >= rules.min_histogram_words)
    )


def evaluate_quality(
    docs: DataFrame,
    references: DataFrame | None = None,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Add quality counts, two distances, ``base_failed`` and ``kept`` to every row of ``docs``.

    The counts are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines that contain a
    word and duplicate an earlier line) and ``n_repeat_words``. ``base_failed`` means too few words or
    too many repeated ones. Other documents are ``kept`` unless ``char_distance`` or ``word_distance``
    exceeds its threshold. ``references`` defaults to the ``language_references`` of ``docs``.

    Null or empty text has no words and fails the base rules; long text is not truncated. If
    ``lang`` is null or has no reference, the distances are null and only the base rules apply.
    Ties between common words are broken alphabetically. Duplicate rows are preserved, empty input
    produces empty output, and input columns that share a name with an output column are replaced.
    """
    if references is None:
        references = language_references(docs, rules)
    joined = lookup_join(_tokenize_documents(docs), references, ["lang"], "left")
    metrics = joined.select("row", inline(array(_quality_metrics())))
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    base_failed = (col("n_words") < rules.min_words) | is_repetitive
    return unnest_row(
        metrics,
        **{name: col(name) for name in metrics.columns[1:]},
        base_failed=base_failed,
        kept=~base_failed & ~_diverges_from_reference(rules),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, distances from its language reference, and ``kept`` flag."""
    docs = read_corpus(spark, data_dir).select("doc_id", "text", "lang")
    distance_cols = ["char_distance", "word_distance"]
    evaluated = evaluate_quality(docs).drop("text", "lang")
    return evaluated.select(*evaluated.drop(*distance_cols).columns, *distance_cols)
