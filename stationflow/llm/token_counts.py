"""Count the tokens in every prefix of a text in one pass using dynamic programming.

Truncating a text changes how its end is encoded, so token offsets do not give a prefix's token
count, and a longer prefix can even have fewer tokens. However, in byte-pair encoding a token
sequence is the encoding of its text if and only if every adjacent pair is the encoding of that
pair's text (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). Of the tokens that
end at a position, exactly one can therefore follow the last token of the preceding prefix, and

    count[end] = count[end - len(that token)] + 1.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, get, least, lit, size, transform, when
from tokenizers import Tokenizer

from stationflow.llm.arrays import lengths_to_offsets, slice_by_text_size, to_list_array
from stationflow.llm.corpus import sanitize_text
from stationflow.llm.encoding import LOOKUP_BYTES, WordCache, is_byte_level_bpe

_PAIR_CACHE_SIZE = 2**18

# Matches positions where a prefix may be pre-tokenized differently from the full text.
_UNSTABLE_SPLIT_PATTERN = re.compile(r"\s\s|'")


def count_tokens(
    documents: DataFrame,
    tokenizer_path: str,
    budget: int = 512,
    keep_prefixes: bool = False,
) -> DataFrame:
    """Count each text's byte-level BPE tokens and find its longest prefix within a token `budget`.

    Returns `doc_id`, `n_bytes` and `n_tokens` for each row, plus the length (`fit_chars`) and token
    count (`fit_tokens`) of that prefix. `keep_prefixes` adds `prefix_tokens`, where element `i` is
    the token count of the first `i` characters. Store it for later queries with `tokens_in_prefix`,
    `longest_prefix` and `truncate`, which do not need a tokenizer.

    No special tokens are added, but one that appears in a text counts as a single token. Null and
    empty texts have 0 tokens. Every input row produces an output row, including rows with null or
    duplicate ids. Other columns are ignored, and empty input returns no rows.
    """
    if budget < 0:
        raise ValueError("the budget cannot be negative")
    broadcast_counter = documents.sparkSession.sparkContext.broadcast(
        PrefixCounter(tokenizer_path)
    )

    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_by_text_size(batches, LOOKUP_BYTES):
            prefix_counts = broadcast_counter.value.tables(batch["text"])
            fit_lengths = [
                np.flatnonzero(counts <= budget)[-1] for counts in prefix_counts
            ]
            columns = {
                "doc_id": batch["doc_id"],
                "n_bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
                "n_tokens": np.array(
                    [counts[-1] for counts in prefix_counts], np.int64
                ),
                "fit_chars": np.array(fit_lengths, np.int64),
                "fit_tokens": np.array(
                    [
                        counts[length]
                        for counts, length in zip(prefix_counts, fit_lengths)
                    ],
                    np.int64,
                ),
            }
            if keep_prefixes:
                bounds = lengths_to_offsets([len(counts) for counts in prefix_counts])
                columns["prefix_tokens"] = to_list_array(
                    np.concatenate(prefix_counts), bounds
                )
            yield pa.record_batch(columns)

    schema = "doc_id bigint, n_bytes bigint, n_tokens bigint, fit_chars bigint, fit_tokens bigint"
    texts = documents.select(col("doc_id").cast("bigint"), sanitize_text())
    return texts.mapInArrow(
        count_partition_tokens, schema + ", prefix_tokens array<int>" * keep_prefixes
    )


def tokens_in_prefix(prefix_tokens: Column | str, n_chars: Column | int) -> Column:
    """Return the token count of the first `n_chars` characters, or of the full text if shorter."""
    return get(prefix_tokens, least(lit(n_chars), size(prefix_tokens) - 1).cast("int"))


def longest_prefix(prefix_tokens: Column | str, budget: Column | int) -> Column:
    """Return the character length of the longest prefix with at most `budget` tokens."""
    return array_max(
        transform(prefix_tokens, lambda n_tokens, i: when(n_tokens <= budget, i))
    )


def truncate(
    text: Column | str, prefix_tokens: Column | str, budget: Column | int
) -> Column:
    """Truncate `text` to its longest prefix with at most `budget` tokens."""
    return F.left(text, longest_prefix(prefix_tokens, budget))


class PrefixCounter:
    """Computes token counts for every prefix of a text. The tokenizer is loaded lazily."""

    def __init__(self, path: str):
        self._definition = Path(path).read_bytes()
        if not str(path).endswith(".json") or not is_byte_level_bpe(
            json.loads(self._definition)
        ):
            raise ValueError(f"{path} is not a byte-level BPE tokenizer")
        self._memo = WordCache()
        self._may_follow: dict[tuple[str, str], bool] = {}
        self._latest = "", [""], [0]
        self._model = None

    def tables(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token counts of the first 0, 1, 2, ... characters of each text."""
        if self._model is None:
            self._load()
        deltas, bounds = self._memo.map(texts, self._steps, np.int32)
        cumulative = np.zeros(len(deltas) + 1, np.int32)
        np.cumsum(deltas, out=cumulative[1:])
        return [
            cumulative[start : end + 1] - cumulative[start]
            for start, end in pairwise(bounds)
        ]

    def _load(self) -> None:
        tokenizer = Tokenizer.from_buffer(self._definition)
        self._model, self._split = (
            tokenizer.model,
            tokenizer.pre_tokenizer.pre_tokenize_str,
        )
        self._vocabulary = {
            token: token for token in tokenizer.get_vocab(with_added_tokens=False)
        }
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        longest_first = map(re.escape, sorted(added_tokens, key=len, reverse=True))
        self._special = re.compile("|".join(longest_first) or "(?!)")

    def _steps(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the token count delta and UTF-8 byte length of each character."""
        deltas = b"".join(
            np.diff(np.array(self._costs(text), np.int32)) for text in texts
        )
        data = np.frombuffer("".join(texts).encode(), np.uint8)
        char_starts = np.flatnonzero((data & 0xC0) != 0x80)
        return np.frombuffer(deltas, np.int32), np.diff(char_starts, append=len(data))

    def _costs(self, text: str) -> list[int]:
        """Return a text's prefix token counts, treating incomplete special tokens as plain text."""
        counts, offset = [0], 0
        for match in self._special.finditer(text):
            base = counts[-1]
            counts += (
                base + count
                for count in self._costs(text[offset : match.end() - 1])[1:]
            )
            counts.append(counts[match.start()] + 1)
            offset = match.end()
        remainder = text[offset:]
        for symbols, (start, end) in self._split(remainder):
            word, base = remainder[start:end], counts[-1]
            word_prefix_counts = self._word_costs(symbols)
            if not word.isascii():
                char_ends = accumulate((len(char.encode()) for char in word), initial=0)
                word_prefix_counts = [
                    word_prefix_counts[char_end] for char_end in char_ends
                ]
            counts += [base + count for count in word_prefix_counts[1:]]
        return (
            self._mend_cut_words(remainder, counts, offset)
            if _UNSTABLE_SPLIT_PATTERN.search(remainder)
            else counts
        )

    def _mend_cut_words(self, text: str, counts: list[int], offset: int) -> list[int]:
        """Correct the counts of prefixes that are pre-tokenized differently from the full text.

        These prefixes end one or two characters into a word, where either its leading space merges
        with the preceding whitespace or a contraction such as `'ll` is split.
        """
        corrected, prev_start = counts.copy(), 0
        for _, (start, end) in self._split(text):
            unstable_match = _UNSTABLE_SPLIT_PATTERN.search(text, start - 1, start + 1)
            for prefix_end in (
                range(start + 1, min(start + 2, end) + 1) if unstable_match else ()
            ):
                words = self._split(text[prev_start:prefix_end])
                tail_count = sum(self._word_costs(symbols)[-1] for symbols, _ in words)
                corrected[offset + prefix_end] = (
                    counts[offset + prev_start] + tail_count
                )
            prev_start = start
        return corrected

    def _word_costs(self, symbols: str) -> list[int]:
        """Apply the recurrence to compute the token count of each byte prefix of a word.

        Words arrive sorted, so each reuses the results for its common prefix with the previous one.
        """
        if len(symbols) == 1:
            return [0, 1]
        prev_symbols, last_tokens, counts = self._latest
        common_length = min(len(prev_symbols), len(symbols))
        while not prev_symbols.startswith(symbols[:common_length]):
            common_length -= 1 + common_length // 16
        last_tokens = last_tokens[: common_length + 1]
        counts = counts[: common_length + 1]
        lookup_token = self._vocabulary.get
        lookup_pair = self._may_follow.get
        for end in range(common_length + 1, len(symbols) + 1):
            for start in range(end - 1, -1, -1):
                if token := lookup_token(symbols[start:end]):
                    is_valid_pair = lookup_pair((last_tokens[start], token))
                    if is_valid_pair or (
                        is_valid_pair is None
                        and self._follows(last_tokens[start], token)
                    ):
                        break
            last_tokens.append(token)
            counts.append(counts[start] + 1)
        self._latest = symbols, last_tokens, counts
        return counts

    def _follows(self, left: str, right: str) -> bool:
        """Check whether two adjacent tokens re-encode to the same pair, and cache the result."""
        if len(self._may_follow) >= _PAIR_CACHE_SIZE:
            self._may_follow.clear()
        merged = [token.value for token in self._model.tokenize(left + right)]
        self._may_follow[left, right] = merged == ([left, right] if left else [right])
        return self._may_follow[left, right]
