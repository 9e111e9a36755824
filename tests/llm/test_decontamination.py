"""Test benchmark decontamination against a brute-force n-gram search."""

import math
import random
import re

import pytest

from orderlake.llm.automaton import SuffixAutomaton
from orderlake.llm.decontamination import (
    MatchLimits,
    find_contamination,
    remove_contamination,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    make_df,
    has_clashing_columns,
    with_clashing_columns,
    words,
)

ITEM_SCHEMA = "item_id bigint, text string"
QUESTION = "Which river runs through the old town of Aldwick, and where does it end?"


def tokenize_words(text):
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def brute_force(text, items, limits):
    tokens = tokenize_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item in ((item_id, tokenize_words(item)) for item_id, item in items):
        size = min(limits.words, math.ceil(limits.item_coverage * len(item)))
        ngrams = (
            {tuple(item[start : start + size]) for start in range(len(item) - size + 1)}
            if item
            else set()
        )
        for start in range(len(tokens)):
            if tuple(tokens[start : start + size]) in ngrams:
                matched_positions.update(range(start, start + size))
                matched_ids.add("" if item_id is None else str(item_id))
    return len(tokens), sorted(matched_positions), sorted(matched_ids)


@pytest.mark.parametrize("seed", range(30))
def test_automaton_finds_all_ngrams_and_longest_match(seed):
    rng = random.Random(seed)
    sequences = [bytes(rng.choices(range(3), k=rng.randint(0, 12))) for _ in range(5)]
    sizes = [rng.randint(1, 5) for _ in sequences]
    stream = bytes(rng.choices(range(4), k=80))
    expected = set()
    for end in range(1, len(stream) + 1):
        longest = max(
            n
            for n in range(end + 1)
            if any(stream[end - n : end] in sequence for sequence in sequences)
        )
        matched_ids = (
            n
            for n, size in enumerate(sizes)
            if size <= end and stream[end - size : end] in sequences[n]
        )
        expected |= {(end, sizes[n], longest, n) for n in matched_ids}
    actual = SuffixAutomaton(sequences, sizes).matches(stream)
    assert {
        (*match, n) for *match, sequence_ids in actual for n in sequence_ids
    } == expected


@pytest.mark.parametrize(
    "limits", [MatchLimits(), MatchLimits(6, 0.5), MatchLimits(automaton_bytes=400)]
)
def test_find_contamination_matches_brute_force(spark, limits):
    rng = random.Random(3)
    items = [(n, " ".join(words(rng, rng.randint(3, 25), 6))) for n in range(20)]
    items += [
        (None, "Ünï ÇÖDÉ"),
        (None, "ÜNï"),
        (30, None),
        (31, "?!"),
        items[0],
        (32, items[1][1]),
    ]
    texts = [
        " ".join([*words(rng, 9, 7), text.upper(), *words(rng, 30, 7)])
        for _, text in items[:12]
    ]
    texts += [*EDGE_CASE_TEXTS, texts[0], "filler " * 170_000 + items[2][1]]
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[1])]

    actual = find_contamination(
        with_clashing_columns(make_df(spark, TEXT_SCHEMA, rows)),
        make_df(spark, ITEM_SCHEMA, items),
        limits,
    ).collect()
    assert len(actual) == len(rows) and has_clashing_columns(actual)
    for row in actual:
        matched_positions = [
            position for span in row.spans for position in range(span.start, span.end)
        ]
        assert (row.n_words, matched_positions, row.item_ids) == brute_force(
            row.text, items, limits
        )
        assert row.n_hit == len(matched_positions)
        if matched_positions:
            assert tokenize_words(row.cut_text) == [
                word
                for n, word in enumerate(tokenize_words(row.text))
                if n not in matched_positions
            ]


def test_removes_spans_and_drops_heavily_contaminated_documents(spark):
    clean_text = (
        "Sö much else is said here that the question is but a small part of it all"
    )
    rows = [
        (1, f"{clean_text}: {QUESTION} {clean_text}", 0),
        (2, f"Quiz. {QUESTION}", 0),
        (3, clean_text, 7),
        (4, None, None),
    ]
    docs_df = make_df(spark, f"{TEXT_SCHEMA}, n_chars bigint", rows)
    benchmark_df = make_df(spark, ITEM_SCHEMA, [(1, QUESTION)])
    expected = f"{clean_text}: ? {clean_text}"
    assert sorted(
        map(tuple, remove_contamination(docs_df, benchmark_df).collect())
    ) == [(1, expected, len(expected)), *rows[2:]]
    assert (
        sorted(
            map(
                tuple,
                remove_contamination(docs_df, benchmark_df, max_hit_share=0).collect(),
            )
        )
        == rows[2:]
    )
    assert (
        sorted(
            map(tuple, remove_contamination(docs_df, benchmark_df.limit(0)).collect())
        )
        == rows
    )
