"""Encode texts with a tokenizer file, caching results to avoid re-tokenizing repeated words."""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from stationflow.llm.arrays import (
    lengths_to_offsets,
    from_binary_array,
    to_binary_array,
)
from stationflow.llm.words import is_space

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Memory limit for the word cache in each Python worker. Every lookup scans the whole cache, so it
# should cover about `LOOKUP_BYTES` of text.
MEMO_BYTES = 32 * 2**20
LOOKUP_BYTES = 4 * 2**20
_CACHE_LOOKUPS = 256

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_MULTIBYTE_SPACE_BYTES = [0x80, 0x81, 0x9A, 0xA0, 0xC2]

_PIECES_PER_TEXT, _TEXTS_PER_CALL = 64, 64

# Maps a list of texts to their concatenated values and the number of text bytes each value covers.
EncodeFn = Callable[[list[str]], tuple[np.ndarray, np.ndarray]]


def tokenizer_file(name: str = DEFAULT_TOKENIZER, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def is_byte_level_bpe(config: dict) -> bool:
    """Check for plain byte-level BPE, whose tokens never span a word and the whitespace after it."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        model.get("type") == "BPE"
        and not any(map(model.get, unsupported_options))
        and all(symbol in model["vocab"] for symbol in ByteLevel.alphabet())
        and not config.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            any(map(token.get, ("single_word", "lstrip", "rstrip")))
            or any(map(str.isspace, token["content"]))
            for token in config.get("added_tokens", ())
        )
    )


class WordCache:
    """A memory-bounded LRU cache for applying a function to texts word by word.

    Each cache key, or piece, is a word with its leading whitespace. Byte-level BPE encodes a piece,
    and any prefix of it, the same way in isolation as in context.
    """

    def __init__(self) -> None:
        self._known = pa.schema(
            {"piece": pa.binary(), "values": pa.binary()}
        ).empty_table()

    def map(
        self, texts: pa.Array, encode_fn: EncodeFn, dtype: type
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated values of each text's pieces as a ragged array of `dtype`."""
        data, text_offsets = from_binary_array(texts)
        piece_offsets = _piece_offsets(data, text_offsets)
        pieces = to_binary_array(data, piece_offsets).dictionary_encode()
        dict_indices = pc.index_in(self._known["piece"], pieces.dictionary)
        is_hit = dict_indices.is_valid()
        hit_indices = dict_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(pieces.dictionary)), hit_indices)
        miss_indices = miss_indices[
            pc.sort_indices(pieces.dictionary.take(miss_indices)).to_numpy()
        ]

        new_entries = _encode_pieces(pieces.dictionary.take(miss_indices), encode_fn)
        used_entries = pa.concat_tables(
            [self._known.filter(is_hit), new_entries]
        ).combine_chunks()
        values = (
            used_entries["values"]
            .take(np.argsort(np.append(hit_indices, miss_indices)))
            .take(pieces.indices)
        )
        self._remember(used_entries, self._known.filter(pc.invert(is_hit)))
        flat_values, value_offsets = from_binary_array(values, dtype)
        return flat_values, value_offsets[piece_offsets.searchsorted(text_offsets)]

    def _remember(self, used_entries: pa.Table, unused_entries: pa.Table) -> None:
        """Keep the most recently used entries and evict those beyond the cache limits."""
        batches = [*used_entries.to_batches(), *unused_entries.to_batches()]
        within_limit = np.cumsum([batch.nbytes for batch in batches]) <= MEMO_BYTES
        retained_batches = [
            batch
            for batch, fits in zip(batches[:_CACHE_LOOKUPS], within_limit)
            if fits and len(batch)
        ]
        self._known = pa.Table.from_batches(retained_batches, used_entries.schema)


def _encode_pieces(pieces: pa.Array, encode_fn: EncodeFn) -> pa.Table:
    """Encode pieces in bulk, concatenating them only where the piece boundary is preserved."""
    data, offsets = from_binary_array(pieces)
    is_text_boundary = ~np.isin(offsets, _piece_offsets(data, offsets[:0]))
    is_text_boundary[::_PIECES_PER_TEXT] = True
    values, widths = encode_fn(
        to_binary_array(data, offsets[is_text_boundary]).cast(pa.string()).to_pylist()
    )
    values_by_piece = to_binary_array(
        values, lengths_to_offsets(widths).searchsorted(offsets)
    )
    return pa.table({"piece": pieces, "values": values_by_piece})


def _piece_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return split offsets: text boundaries, and ASCII whitespace not preceded by possible whitespace."""
    space_mask = is_space(data)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = space_mask[1:] & ~space_mask[:-1]
    after_multibyte = np.flatnonzero(is_boundary[1:] & (data > 127)) + 1
    is_boundary[
        after_multibyte[np.isin(data[after_multibyte - 2], _MULTIBYTE_SPACE_BYTES)]
    ] = False
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


class Encoder:
    """A serializable wrapper around a `tokenizers` (.json) or SentencePiece (.model) file.

    Broadcast it so that each worker reuses its tokenizer and word cache across tasks.
    """

    def __init__(self, path: str):
        self._definition = Path(path).read_bytes()
        self._is_json = not str(path).endswith(".model")
        use_word_cache = self._is_json and is_byte_level_bpe(
            json.loads(self._definition)
        )
        self._memo = WordCache() if use_word_cache else None
        self._tokenizer = self._widths = None

    def greatest_id(self) -> int:
        tokenizer = self._load()
        return (
            max(tokenizer.get_vocab().values()) if self._is_json else len(tokenizer) - 1
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return token IDs as a ragged array, without adding special tokens, padding or truncating."""
        if self._tokenizer is None:
            self._tokenizer = self._load()
        if self._memo:
            return self._memo.map(texts, self._ids_and_widths, np.uint32)
        return from_binary_array(
            pa.array(self._ids(texts.to_pylist()), pa.large_binary()), np.uint32
        )

    def _load(self) -> Tokenizer | sentencepiece.SentencePieceProcessor:
        if not self._is_json:
            return sentencepiece.SentencePieceProcessor(model_proto=self._definition)
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_buffer(self._definition)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        return tokenizer

    def _ids_and_widths(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        if self._widths is None:
            # A byte-level token has one symbol per byte, whereas an added token is plain text.
            width_by_id = {
                token_id: len(token)
                for token, token_id in self._tokenizer.get_vocab().items()
            }
            for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
                width_by_id[token_id] = len(token.content.encode())
            self._widths = np.array(
                [
                    width_by_id.get(token_id, 0)
                    for token_id in range(max(width_by_id) + 1)
                ]
            )
        ids = np.frombuffer(b"".join(self._ids(texts)), np.uint32)
        return ids, self._widths[ids]

    def _ids(self, texts: list[str]) -> list[bytes]:
        packed_ids = []
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            batch = texts[start : start + _TEXTS_PER_CALL]
            if self._is_json:
                encodings = self._tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
                id_lists = (encoding.ids for encoding in encodings)
            else:
                id_lists = self._tokenizer.encode(batch, num_threads=1)
            packed_ids += (np.array(ids, np.uint32).tobytes() for ids in id_lists)
        return packed_ids
