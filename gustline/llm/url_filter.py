"""URL filtering: explicit rules first, then naive Bayes over the words in the host and path.

Host names often concatenate words. A unigram model segments them with the Viterbi algorithm, so
that ``bestcasinodeals`` yields the word ``casino``, and a multinomial naive Bayes classifier scores
the words. Both models are tables covering every observed word. Each distinct run of letters is
joined to the scores of its substrings, and each distinct URL to the weights of its words.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_overlap,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count_if,
    explode,
    explode_outer,
    flatten,
    isnotnull,
    left,
    length,
    lit,
    log,
    lower,
    map_from_entries,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    sort_array,
    struct,
    translate,
    when,
)

from gustline.llm.corpus import read_corpus, unnest_row
from gustline.operators.joins import lookup_join, shuffle_join
from gustline.sources.tables import create_empty_df, create_local_df
from gustline.sources.workspace import ScratchSpace, materialize

ALLOW, BLOCK = "allow", "block"


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, matching the path prefix ``path``."""

    verdict: str
    host: str
    path: str


DEFAULT_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)
# Words used to label a host as blocked when no labelled URLs are available.
SEED_WORDS = (
    "adult",
    "ads",
    "bets",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)

MAX_WORD_LENGTH = 24

_SEED_SHARE = 1e-4
_HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_WINDOW_PATTERN = f"(?=(.{{1,{MAX_WORD_LENGTH}}}))"
_MARKUP_PATTERN = r"(?is)<(script|style)\b.*?(?:</\1|\z)[^>]*>?|<[^<>]*>|&\w+;"


@dataclass(frozen=True)
class Segmenter:
    """A unigram segmenter with log probabilities for known words, unknown words and letters."""

    words: dict[str, float]
    unknown_word: float
    unknown_letter: float = -math.log(26)

    def split(self, text: str) -> list[str]:
        """Return the most probable segmentation of ``text``. Ties favour the longest last word."""
        best_scores, backpointers = [0.0], [0]
        for stop in range(1, len(text) + 1):
            candidates = range(max(stop - MAX_WORD_LENGTH, 0), stop)
            scores = [
                best_scores[start] + self._score(text[start:stop])
                for start in candidates
            ]
            best_scores.append(max(scores))
            backpointers.append(candidates[scores.index(best_scores[-1])])
        words, stop = [], len(text)
        while stop:
            words.append(text[backpointers[stop] : stop])
            stop = backpointers[stop]
        return words[::-1]

    def _score(self, word: str) -> float:
        return self.words.get(word, self.unknown_word + self.unknown_letter * len(word))


@dataclass(frozen=True)
class Vocabulary:
    """A distributed unigram model: each ``word`` with its log probability as ``score``."""

    words: DataFrame
    unknown_word: float


@dataclass(frozen=True)
class UrlClassifier:
    """A naive Bayes model in log odds of blocking: a prior and a ``weight`` per known ``word``."""

    vocabulary: Vocabulary
    prior: float
    weights: DataFrame


def _host_and_path() -> tuple[Column, Column]:
    url = coalesce(col("url").cast("string"), lit(""))
    host, path = (regexp_extract(url, _HOST_PATH_PATTERN, group) for group in (1, 2))
    return translate(host, ascii_uppercase, ascii_lowercase), path


def _segment_letter_runs(runs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Split each ``run`` into ``words``. ``runs`` must be materialized with a unique ``run_id``."""
    unknown_word_score = vocabulary.unknown_word

    @arrow_udf("array<string>")
    def segment_runs(letter_runs: pa.Array, word_scores: pa.Array) -> pa.Array:
        words = [
            Segmenter(dict(scores.as_py() or ()), unknown_word_score).split(run)
            for run, scores in zip(letter_runs.to_pylist(), word_scores, strict=True)
        ]
        return pa.array(words, pa.list_(pa.string()))

    windows = regexp_extract_all("run", lit(_WINDOW_PATTERN), 1)
    substrings = (
        runs.select("run_id", explode(windows).alias("window"))
        .withColumn("size", explode(sequence(lit(1), length("window"))))
        .select("run_id", left("window", "size").alias("word"))
    )
    scores_by_run = (
        lookup_join(substrings, vocabulary.words, ["word"])
        .groupBy("run_id")
        .agg(map_from_entries(collect_set(struct("word", "score"))).alias("known"))
    )
    scored = shuffle_join(runs, scores_by_run, ["run_id"], "left")
    return scored.select("run", segment_runs("run", "known").alias("words"))


def _tokenize_url_parts(
    df: DataFrame, text: Column, vocabulary: Vocabulary, scratch: ScratchSpace
) -> DataFrame:
    """Tokenize each distinct host or path ``text`` into ``words`` and add a unique ``text_id``."""

    @arrow_udf("array<string>")
    def extract_letter_runs(texts: pa.Array) -> pa.Array:
        runs = [
            regex.findall(r"\p{L}+", unquote(text).lower())
            for text in texts.to_pylist()
        ]
        return pa.array(runs, pa.list_(pa.string()))

    row_id = monotonically_increasing_id()
    texts = (
        df.select(text.alias("text"))
        .distinct()
        .withColumn("runs", extract_letter_runs("text"))
    )
    texts = scratch.write(texts.withColumn("text_id", row_id), "url-texts")
    exploded = texts.select("text_id", posexplode("runs").alias("place", "run"))
    runs = scratch.write(
        exploded.select("run").distinct().withColumn("run_id", row_id), "url-runs"
    )
    splits = scratch.write(_segment_letter_runs(runs, vocabulary), "url-splits")
    sorted_splits = sort_array(collect_list(struct("place", "words")))
    words = (
        lookup_join(
            exploded, splits, ["run"], bounded_by=splits.select(explode("words"))
        )
        .groupBy("text_id")
        .agg(flatten(sorted_splits["words"]).alias("words"))
    )
    tokenized = shuffle_join(texts.drop("runs"), words, ["text_id"], "left")
    return scratch.write(
        tokenized.withColumn("words", coalesce("words", array())), "url-words"
    )


def learn_vocabulary(pages: DataFrame, seeds: Sequence[str] = SEED_WORDS) -> Vocabulary:
    """Fit a unigram model to the words in the ``html`` of all pages, with no frequency cutoff.

    Each page's host name is removed from its text so that it is not learned as a single word. The
    parts of a hyphenated host name do count as words, and ``seeds`` are always included.
    """
    host, _ = _host_and_path()
    text = replace(lower(regexp_replace("html", _MARKUP_PATTERN, " ")), host)
    hyphenated = F.filter(F.split(host, r"\."), lambda label: label.contains("-"))
    tokens = regexp_extract_all(concat_ws(" ", text, hyphenated), lit(r"\p{L}+"), 0)
    words = pages.select(explode(tokens).alias("word")).filter(
        length("word") <= MAX_WORD_LENGTH
    )
    counts = materialize(words.groupBy("word").count(), "word-counts")
    total = (counts.agg(F.sum("count")).first()[0] or 0) + 1 / _SEED_SHARE
    word_probs = counts.select("word", (col("count") / total).alias("share"))
    min_seed_probs = [(word, _SEED_SHARE) for word in seeds]
    is_seed = col("word").isin(list(seeds))
    seed_probs = (
        word_probs.filter(is_seed)
        .union(
            create_local_df(
                pages.sparkSession, min_seed_probs, "word string, share double"
            )
        )
        .groupBy("word")
        .agg(F.max("share"))
    )
    scores = (
        word_probs.filter(~is_seed)
        .union(seed_probs)
        .select("word", log("share").alias("score"))
    )
    return Vocabulary(scores, -math.log(total))


def label_by_seeds(
    pages: DataFrame, vocabulary: Vocabulary, seeds: Sequence[str] = SEED_WORDS
) -> DataFrame:
    """Label each ``url`` as ``blocked`` if its tokenized host contains a seed word."""
    host, _ = _host_and_path()
    has_seed_word = arrays_overlap("words", lit(list(seeds)).cast("array<string>"))
    with ScratchSpace(pages.sparkSession) as scratch:
        hosts = _tokenize_url_parts(pages, host, vocabulary, scratch)
        labels = materialize(
            hosts.select("text", has_seed_word.alias("blocked")), "host-labels"
        )
    return lookup_join(pages.select("url", host.alias("text")), labels, ["text"]).drop(
        "text"
    )


def train_classifier(labelled_urls: DataFrame, vocabulary: Vocabulary) -> UrlClassifier:
    """Fit naive Bayes with add-one smoothing to all rows with a ``url`` and a ``blocked`` label.

    Every word in these URLs is a feature. Unless both classes are present in the training data,
    the classifier gives every URL log odds of 0.
    """
    spark = labelled_urls.sparkSession
    host, path = _host_and_path()
    valid_urls = labelled_urls.filter(isnotnull("blocked") & (host != ""))
    labels = valid_urls.groupBy(concat(host, path).alias("text")).agg(
        count_if("blocked").alias("bad"), count_if(~col("blocked")).alias("good")
    )
    class_sums = [F.sum(label).alias(label) for label in ("bad", "good")]
    with ScratchSpace(spark) as scratch:
        labels = scratch.write(labels, "url-labels")
        n_blocked_urls, n_allowed_urls = labels.agg(*class_sums).first()
        if not (n_blocked_urls and n_allowed_urls):
            return UrlClassifier(
                vocabulary, 0.0, create_empty_df(spark, "word string, weight double")
            )
        texts = _tokenize_url_parts(labels, col("text"), vocabulary, scratch)
        words = shuffle_join(labels, texts, ["text"]).withColumn(
            "word", explode("words")
        )
        counts = scratch.write(
            words.groupBy("word").agg(*class_sums), "url-word-counts"
        )
        blocked_count = col("bad") + 1
        allowed_count = col("good") + 1
        blocked_total, allowed_total = counts.agg(
            F.sum(blocked_count), F.sum(allowed_count)
        ).first()
        weight = log(blocked_count / lit(blocked_total)) - log(
            allowed_count / lit(allowed_total)
        )
        weights = materialize(
            counts.select("word", weight.alias("weight")), "url-weights"
        )
    return UrlClassifier(vocabulary, math.log(n_blocked_urls / n_allowed_urls), weights)


def _with_log_odds(texts: DataFrame, classifier: UrlClassifier) -> DataFrame:
    """Return ``text`` and ``words`` from ``_tokenize_url_parts`` with log ``odds`` of blocking."""
    words = texts.select("text_id", explode("words").alias("word"))
    # Sum in sorted order so the floating-point total, and thus the verdict, is deterministic.
    total = aggregate(
        sort_array(collect_list("weight")), lit(0.0), lambda acc, x: acc + x
    )
    weighted_words = lookup_join(words, classifier.weights, ["word"])
    weight_sums = weighted_words.groupBy("text_id").agg(total.alias("evidence"))
    log_odds = (coalesce("evidence", lit(0.0)) + classifier.prior).alias("odds")
    return shuffle_join(texts, weight_sums, ["text_id"], "left").select(
        "text", "words", log_odds
    )


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    """Return the ``name`` and ``verdict`` of the longest matching rule. Block rules win ties."""
    host, path = col("host"), col("path")
    matches = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(lit(rule.host + rule.path), lit(rule.verdict)),
        )
        for rule in sorted(
            rules, key=lambda r: (-len(r.host + r.path), r.verdict != BLOCK, r)
        )
    ]
    return coalesce(*matches, lit(None)).cast("struct<name string, verdict string>")


def classify_urls(
    pages: DataFrame, classifier: UrlClassifier, rules: Sequence[Rule] = ()
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``url_words`` and ``block_odds`` to each row.

    The longest matching rule takes precedence. If none matches, a URL is blocked when the
    classifier's log odds are above 0. A ``url`` that is null or has no ``://`` gets an empty host
    and path and falls back to the prior. Long URLs are not truncated. Duplicate rows are preserved,
    empty input gives empty output, and input columns with any of the output names are overwritten.
    """
    host, path = _host_and_path()
    parsed = pages.select(
        struct("*").alias("row"), host.alias("host"), path.alias("path")
    )
    text = concat("host", "path")
    with ScratchSpace(pages.sparkSession) as scratch:
        texts = _tokenize_url_parts(parsed, text, classifier.vocabulary, scratch)
        scores = materialize(_with_log_odds(texts, classifier), "url-odds")
    with_rules = parsed.withColumns(
        {"rule": _longest_matching_rule(rules), "text": text}
    )
    all_words = scores.select(explode_outer("words"))
    prediction = when(col("odds") > 0, BLOCK).otherwise(ALLOW)
    return unnest_row(
        lookup_join(with_rules, scores, ["text"], "left", bounded_by=all_words),
        host=col("host"),
        path=col("path"),
        rule=col("rule.name"),
        verdict=coalesce("rule.verdict", prediction),
        url_words=col("words"),
        block_odds=col("odds"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked by rule, falling back to the classifier."""
    pages = read_corpus(spark, data_dir, "pages")
    vocabulary = learn_vocabulary(pages)
    classifier = train_classifier(label_by_seeds(pages, vocabulary), vocabulary)
    return classify_urls(
        pages.select("page_id", "url"), classifier, DEFAULT_RULES
    ).drop("url")
