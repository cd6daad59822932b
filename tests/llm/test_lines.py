from __future__ import annotations

import random

import duckdb
import pyarrow as pa
import pytest

from stationflow.llm import lines, queries
from stationflow.llm.corpus import staged
from stationflow.llm.lines import remove_repeated_lines
from tests.llm.support import (
    collect_by_id,
    make_documents_df,
    generate_words,
    read_texts,
    words_of,
)


def brute_force(texts: dict, max_edits: int) -> dict:
    """Deduplicate lines by comparing each with all earlier lines of similar length."""
    doc_lines = {doc_id: (texts[doc_id] or "").split("\n") for doc_id in sorted(texts)}
    positions = [
        (doc_id, i)
        for doc_id in doc_lines
        for i, line in enumerate(doc_lines[doc_id])
        if words_of(line)
    ]
    # DuckDB measures edit distance in bytes, so map each character to a distinct single byte.
    alphabet = sorted(set("".join(text or "" for text in texts.values())))
    char_to_byte = {ord(char): code for code, char in enumerate(alphabet, 1)}
    assert len(alphabet) < 128
    encoded_lines = [
        doc_lines[doc_id][i].translate(char_to_byte) for doc_id, i in positions
    ]
    connection = duckdb.connect()
    connection.register(
        "lines", pa.table({"n": range(len(positions)), "line": encoded_lines})
    )
    duplicates = connection.sql(
        f"""SELECT DISTINCT a.n FROM lines a, range({-max_edits}, {max_edits + 1}) gap(n), lines b
        WHERE length(a.line) + gap.n = length(b.line) AND b.n < a.n
          AND levenshtein(a.line[:12], b.line[:12]) <= {2 * max_edits}
          AND levenshtein(a.line, b.line) <= {max_edits}"""
    )
    removed_positions = {positions[n] for (n,) in duplicates.fetchall()}
    retained_lines = {
        doc_id: [
            line
            for i, line in enumerate(doc_lines[doc_id])
            if (doc_id, i) not in removed_positions
        ]
        for doc_id in doc_lines
    }
    return {
        doc_id: (
            "\n".join(retained_lines[doc_id]),
            len(doc_lines[doc_id]) - len(retained_lines[doc_id]),
        )
        for doc_id in doc_lines
    }


def apply_random_edits(rng: random.Random, line: str, n_edits: int) -> str:
    for _ in range(n_edits):
        pos = rng.randrange(len(line) + 1)
        line = (
            line[:pos]
            + rng.choice(["", "a", "é", "🙂"])
            + line[pos + rng.randrange(2) :]
        )
    return line


@pytest.mark.parametrize("max_edits", [0, 1, 2])
def test_line_dedup_matches_brute_force(spark, max_edits):
    rng = random.Random(max_edits)
    base_lines = [
        "".join(rng.choices("abcé🙂 ", k=length))
        for length in range(40)
        for _ in range(4)
    ]
    texts = {
        doc_id: "\n".join(
            apply_random_edits(rng, rng.choice(base_lines), rng.randrange(4))
            for _ in range(12)
        )
        for doc_id in rng.sample(range(-500, 500), 80)
    }
    result = remove_repeated_lines(make_documents_df(spark, texts), max_edits)
    assert collect_by_id(result, "text", "n_removed") == brute_force(texts, max_edits)


def test_handles_edge_case_rows_without_python_udfs(spark, monkeypatch):
    staged_dfs = []
    monkeypatch.setattr(lines, "staged", lambda df: staged_dfs.append(df) or staged(df))
    long_line = " ".join(generate_words(random.Random(0), 40_000))
    similar_lines = "\n".join(f"page {number:05d}" for number in range(30_000))
    rows = [
        (None, "menu"),
        (1, "menu\n\n \nab"),
        (1, "menu\n\n \nab"),
        (2, "menus\n\n \nba\nmenu"),
    ]
    rows += [
        (3, None),
        (4, ""),
        (5, long_line),
        (6, long_line[:99_999] + long_line[100_000:]),
        (7, similar_lines),
    ]
    result = remove_repeated_lines(make_documents_df(spark, rows))
    assert collect_by_id(result, "text", "n_lines", "n_removed") == {
        1: ("menu\n\n \nab", 4, 0),
        2: ("\n \nba", 5, 2),
        3: ("", 0, 0),
        4: ("", 0, 0),
        5: (long_line, 1, 0),
        6: ("", 1, 1),
        7: ("page 00000", 30_000, 29_999),
    }
    for stage_df in (*staged_dfs, result):
        plan = stage_df._jdf.queryExecution().sparkPlan().toString()
        assert not any(
            name in plan for name in ("Python", "InArrow", "Pandas", "Cartesian")
        )


def test_query_matches_brute_force(spark, sample):
    result = queries.line_dedup(spark, sample)
    assert collect_by_id(result, "text", "n_removed") == brute_force(
        read_texts(sample), 1
    )
