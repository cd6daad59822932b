from __future__ import annotations

import random
from collections import defaultdict

import pytest
import regex

from stationflow.llm import decontamination, queries
from stationflow.llm.decontamination import MatchConfig, flag_contaminated
from tests.llm.support import (
    TABLES,
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_words,
    read_texts,
    with_conflicting_columns,
)
from tests.support import make_df

COLUMNS = ("contaminated", "n_overlap_words", "item_id")


def brute_force(texts: dict, items: dict, config: MatchConfig = MatchConfig()) -> dict:
    """Flag contamination by checking every window of each alignment with enough matching words."""

    def tokenize(text: str | None) -> list[str]:
        return regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())

    items = {item_id: tokenize(text) for item_id, text in items.items()}
    inverted_index = defaultdict(list)
    for item_id, words in items.items():
        for pos, word in enumerate(words):
            inverted_index[word].append((item_id, pos))
    result = {}
    for doc_id, text in texts.items():
        words = tokenize(text)
        alignments = defaultdict(set)
        covered = set()
        matched_ids = []
        for pos, word in enumerate(words):
            for item_id, item_pos in inverted_index[word]:
                alignments[item_id, pos - item_pos].add(pos)
        for (item_id, offset), match_positions in alignments.items():
            width = min(config.window, len(items[item_id]))
            min_matches = width - config.substitutions * (width == config.window)
            if width < config.shortest or len(match_positions) < min_matches:
                continue
            for start in range(
                max(offset, 0),
                min(offset + len(items[item_id]), len(words)) - width + 1,
            ):
                if (
                    len(match_positions.intersection(range(start, start + width)))
                    >= min_matches
                ):
                    covered.update(range(start, start + width))
                    matched_ids.append(item_id)
        result[doc_id] = (bool(covered), len(covered), min(matched_ids, default=None))
    return result


def make_benchmark_df(spark, items: dict | list):
    rows = list(items.items()) if isinstance(items, dict) else items
    return with_conflicting_columns(make_df(spark, TABLES["benchmark"], rows))


@pytest.mark.parametrize(
    ("matching", "filter_bits"),
    [
        (MatchConfig(), 2**28),
        (MatchConfig(), 64),
        (MatchConfig(6, 1, ("1101",), 2), 2**28),
    ],
)
def test_contamination_flags_match_brute_force(
    spark, monkeypatch, matching, filter_bits
):
    monkeypatch.setattr(decontamination, "_MAX_FILTER_BITS", filter_bits)
    rng = random.Random(filter_bits)
    items = {
        item_id: " ".join(generate_words(rng, item_id, 40)) for item_id in range(32)
    }
    texts = dict(enumerate(EDGE_CASE_TEXTS))
    for doc_id in range(10, 400):
        leaked = rng.choice(items).split()[rng.choice([0, 0, 3]) :]
        noisy = [word if rng.random() > doc_id % 4 / 10 else "other" for word in leaked]
        texts[doc_id] = ", ".join(
            generate_words(rng, doc_id % 5, 40)
            + noisy
            + generate_words(rng, doc_id % 3, 40)
        )
    expected = brute_force(texts, items, matching)
    assert 50 < sum(flag for flag, *_ in expected.values()) < 350
    result = flag_contaminated(
        make_documents_df(spark, texts), make_benchmark_df(spark, items), matching
    )
    assert collect_by_id(result, *COLUMNS) == expected


def test_rejects_masks_that_could_miss_a_match():
    with pytest.raises(ValueError, match="would miss"):
        MatchConfig(masks=("1111111",))


def test_handles_edge_case_rows(spark):
    item = "a b c d e f g h i j k l m"
    benchmark_df = make_benchmark_df(
        spark, [(None, item), (7, item), (7, item), (8, None), (9, "")]
    )
    rows = [(None, item), (1, item), (1, item), (1, None), (2, None)]
    rows += [(3, item[:13]), (4, item[13:])]
    corpus = make_documents_df(spark, [*rows, (5, "filler " * 400_000 + item.upper())])
    assert collect_by_id(flag_contaminated(corpus, benchmark_df), *COLUMNS) == {
        **dict.fromkeys((1, 5), (True, 13, 7)),
        **dict.fromkeys((2, 3, 4), (False, 0, None)),
    }
    assert (
        flag_contaminated(corpus, make_benchmark_df(spark, []))
        .filter("NOT contaminated")
        .count()
        == 5
    )


def test_query_matches_brute_force(spark, sample):
    expected = brute_force(read_texts(sample), read_texts(sample, "benchmark"))
    assert (
        collect_by_id(queries.benchmark_contamination(spark, sample), *COLUMNS)
        == expected
    )
