"""Test URL rules, host segmentation and the URL classifier. All hostnames are fictitious."""

import math
from dataclasses import replace
from itertools import combinations, islice, pairwise, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gustline.llm.url_filter import (
    DEFAULT_RULES,
    MAX_WORD_LENGTH,
    Rule,
    Segmenter,
    UrlClassifier,
    Vocabulary,
    classify_urls,
    label_by_seeds,
    learn_vocabulary,
    train_classifier,
    url_verdicts,
)
from gustline.operators import joins
from tests.llm.support import (
    assert_colliding_columns_preserved,
    read_table_rows,
    with_colliding_columns,
)
from tests.support import records

PAGES_SCHEMA = "url string, html string"

RULE_CASES = [
    (
        "https://A.Example.ORG/es/1?x#y",
        "a.example.org",
        "/es/1",
        "example.org/es/",
        "block",
    ),
    ("http://example.org/en/17", "example.org", "/en/17", "example.org/en/1", "block"),
    ("http://example.org/EN/17", "example.org", "/EN/17", "org/", "allow"),
    ("http://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
    ("http://example.org?a=/es/", "example.org", "", None, "allow"),
    ("http://example.org:80/es/", "example.org:80", "/es/", None, "allow"),
    ("ftp://É.example.com/de/://x", "É.example.com", "/de/://x", "com/de/", "block"),
    ("://com/fr/\nx", "com", "/fr/\nx", "com/fr/", "allow"),
    ("http://telecom/de/", "telecom", "/de/", None, "allow"),
    (
        "http://example.net/" + "a" * 20_000,
        "example.net",
        "/" + "a" * 20_000,
        None,
        "allow",
    ),
    ("example.org/es/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


@pytest.fixture
def indifferent(spark) -> UrlClassifier:
    vocabulary = Vocabulary(
        spark.createDataFrame([], "word string, score double"), -9.0
    )
    return UrlClassifier(
        vocabulary, 0.0, spark.createDataFrame([], "word string, weight double")
    )


def generate_words(count: int) -> list[str]:
    return [
        "".join(letters) for letters in islice(product("bcfghjklmnq", repeat=5), count)
    ]


@settings(deadline=None, database=None)
@given(st.text("abc", min_size=1, max_size=8))
def test_viterbi_finds_highest_scoring_segmentation(text):
    model = Segmenter({"a": -3.0, "ab": -2.5, "bc": -1.0, "cab": -4.0, "c": -6.0}, -5.0)
    offsets = range(1, len(text))
    boundary_sets = (
        bounds for n in range(len(text)) for bounds in combinations(offsets, n)
    )
    splits = [
        [text[a:b] for a, b in pairwise([0, *bounds, None])] for bounds in boundary_sets
    ]
    actual = model.split(text)
    assert actual in splits
    best_score = max(sum(map(model._score, words)) for words in splits)
    assert sum(map(model._score, actual)) == pytest.approx(best_score)


def test_rules_handle_edge_cases_duplicates_and_column_name_collisions(
    spark, indifferent
):
    urls_df = spark.createDataFrame(
        [(case[0], None) for case in RULE_CASES * 2], PAGES_SCHEMA
    )
    actual = records(
        classify_urls(
            with_colliding_columns(urls_df, "host", "rule"), indifferent, DEFAULT_RULES
        )
    )
    cases = [
        tuple(row[n] for n in ("url", "host", "path", "rule", "verdict"))
        for row in actual
    ]
    assert cases == RULE_CASES * 2
    assert_colliding_columns_preserved(actual)


def test_block_rule_takes_precedence_over_allow_rule_of_equal_length(
    spark, indifferent
):
    urls_df = spark.createDataFrame([("http://a.test/bc", None)], PAGES_SCHEMA)
    rules = [Rule("allow", "a.test", "/"), Rule("block", "test", "/bc")]
    assert classify_urls(urls_df, indifferent, rules).first().verdict == "block"


def test_naive_bayes_matches_hand_computed_odds(spark, indifferent):
    rows = [
        ("x://a/a", True),
        ("x://b/a", False),
        ("x://b", False),
        (None, True),
        ("x://a", None),
    ]
    labelled_df = spark.createDataFrame(rows, "url string, blocked boolean")
    model = train_classifier(labelled_df, indifferent.vocabulary)
    assert math.exp(model.prior) == pytest.approx(1 / 2)
    odds = {word: math.exp(weight) for word, weight in model.weights.collect()}
    assert odds == pytest.approx({"a": (3 / 4) / (2 / 5), "b": (1 / 4) / (3 / 5)})


def test_words_cooccurring_with_seeds_block_unseen_hosts(spark):
    html = "<p>lucky jackpot garden river news</p><script>var hidden;</script>&copy; {}"
    hosts = [
        "luckycasino.test",
        "jackpotpoker.test",
        "gardennews.test",
        "rivernews.test",
    ] * 5
    pages_df = spark.createDataFrame(
        [(f"http://{h}/", html.format(h)) for h in hosts], PAGES_SCHEMA
    )
    vocabulary = learn_vocabulary(pages_df)
    assert (
        not {"hidden", "copy", "luckycasino"} & dict(vocabulary.words.collect()).keys()
    )

    classifier = train_classifier(label_by_seeds(pages_df, vocabulary), vocabulary)
    unseen = [
        ("http://luckyjackpot24.test/", None),
        ("http://rivergarden.test/n%65ws", None),
    ]
    actual = classify_urls(
        spark.createDataFrame(unseen, PAGES_SCHEMA), classifier
    ).collect()
    assert [(row.url_words, row.verdict) for row in actual] == [
        (["lucky", "jackpot", "test"], "block"),
        (["river", "garden", "test", "news"], "allow"),
    ]


def test_rarest_word_in_large_vocabulary_prevents_false_seed_match(spark):
    html = " ".join([*generate_words(100_010) * 2, "dryads"])
    pages_df = spark.createDataFrame([("http://dryads.test/", html)], PAGES_SCHEMA)
    vocabulary = learn_vocabulary(pages_df)
    assert not label_by_seeds(pages_df, vocabulary).first().blocked
    assert math.exp(-vocabulary.unknown_word) == pytest.approx(200_021 + 10_000)


def test_large_classifier_retains_weights_for_rare_words(spark):
    words = [*generate_words(100_010), "zebra"]
    scores_df = spark.createDataFrame(
        [(word, -1.0) for word in words], "word string, score double"
    )
    rows = [(f"http://{word}/", word == "zebra") for word in words]
    labelled_df = spark.createDataFrame(rows, "url string, blocked boolean")
    model = train_classifier(labelled_df, Vocabulary(scores_df, -9.0))
    actual = classify_urls(labelled_df.filter("blocked"), model).first()
    assert math.exp(actual.block_odds - model.prior) == pytest.approx(
        (2 / 100_012) / (1 / 200_021)
    )
    assert model.weights.count() == len(words)


def test_urls_without_words_fall_back_to_prior(spark, indifferent):
    rows = [("http://192.0.2.1/", True)] * 2 + [("http://192.0.2.2/", False)]
    labelled_df = spark.createDataFrame(rows, "url string, blocked boolean")
    actual = classify_urls(
        labelled_df, train_classifier(labelled_df, indifferent.vocabulary)
    ).collect()
    assert [row.block_odds for row in actual] == pytest.approx([math.log(2)] * 3)


@pytest.mark.parametrize("broadcast_rows", [joins.MAX_BROADCAST_ROWS, 0])
def test_join_based_segmentation_matches_full_model(
    spark, indifferent, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_rows)
    words = ["a", "ab", "bä", "𐐨𐐩", "ads", "z" * MAX_WORD_LENGTH]
    tokens = ["".join(triple) for triple in product([*words, "q"], repeat=3)]
    rows = [(f"http://{token}.test/ab/{token}", " ".join(words)) for token in tokens]
    pages_df = spark.createDataFrame(rows, PAGES_SCHEMA)
    vocabulary = learn_vocabulary(pages_df)
    full_model = Segmenter(dict(vocabulary.words.collect()), vocabulary.unknown_word)
    actual = classify_urls(
        pages_df, replace(indifferent, vocabulary=vocabulary)
    ).collect()
    assert sorted((row.host, row.url_words) for row in actual) == sorted(
        (
            f"{token}.test",
            [
                word
                for part in (token, "test", "ab", token)
                for word in full_model.split(part)
            ],
        )
        for token in tokens
    )


def test_query_blocks_exactly_the_unwanted_hosts(spark, sample_dir):
    actual = url_verdicts(spark, sample_dir).collect()
    assert len(actual) == len(read_table_rows(sample_dir, "pages"))
    # In the sample data, only unwanted hosts contain hyphens, which are not a classifier feature.
    verdicts = {("-" in row.host, row.verdict) for row in actual if row.rule is None}
    assert verdicts == {(True, "block"), (False, "allow")}


@pytest.mark.parametrize("rows", [[], [(None, None)]])
def test_handles_empty_or_all_null_input(spark, rows):
    pages_df = spark.createDataFrame(rows, PAGES_SCHEMA)
    vocabulary = learn_vocabulary(pages_df)
    classifier = train_classifier(label_by_seeds(pages_df, vocabulary), vocabulary)
    assert [row.verdict for row in classify_urls(pages_df, classifier).collect()] == [
        "allow"
    ] * len(rows)
