"""Tokenize text with the ``tokenizers`` library, deduplicating words to avoid encoding them repeatedly."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

from loanloom.llm.batches import lengths_to_offsets, get_bytes_and_offsets

# The concatenated token ids of a batch of texts, and each text's offset into them.
EncodedBatch = tuple[np.ndarray, np.ndarray]

_PIECES_PER_TEXT = 128
_PIECES_PER_CALL = 8_192

_PUNCTUATION = ".,;:!?"
_IS_PUNCTUATION = np.isin(np.arange(256), list(_PUNCTUATION.encode()))
_IS_SPACE = np.isin(np.arange(256), list(b"\t\n\v\f\r "))
# Possible final bytes of a UTF-8 whitespace character. The highest whitespace code point is U+3000.
_MAY_END_SPACE = np.isin(
    np.arange(256),
    [chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()],
)
# ASCII letters, and the continuation bytes of letters whose lead byte is 0xC3.
_ENDS_LETTER = np.array(
    [
        byte < 0xC0 and chr(byte if byte < 0x80 else byte + 0x40).isalpha()
        for byte in range(256)
    ]
)


class Encoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    A plain byte-level BPE never merges a non-whitespace character with following whitespace, or a letter with following
    punctuation. For these tokenizers, texts are split at those boundaries and each distinct piece is encoded once. All
    other tokenizers fall back to encoding the full texts.
    """

    def __init__(self, tokenizer_json: str):
        # A task has one core, but the library would start a thread and a memory arena for each core of the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = _token_bytes(json.loads(tokenizer_json))

    def encode(self, batches: Sequence[pa.Array]) -> Iterator[EncodedBatch]:
        """Encode each array of non-null, valid UTF-8 texts. Pieces are deduplicated across all arrays in a call."""
        if self._token_bytes is None:
            yield from (self._encode_whole(texts.to_pylist()) for texts in batches)
            return
        pretokenized = [_pretokenize(texts) for texts in batches]
        merged = pa.concat_arrays(
            [pieces.dictionary for pieces, _ in pretokenized]
        ).dictionary_encode()
        starts = range(0, max(len(merged.dictionary), 1), _PIECES_PER_CALL)
        encoded = pa.concat_arrays(
            [
                self._encode_pieces(merged.dictionary.slice(i, _PIECES_PER_CALL))
                for i in starts
            ]
        )
        for (pieces, text_offsets), dict_offset in zip(
            pretokenized,
            lengths_to_offsets([len(pieces.dictionary) for pieces, _ in pretokenized]),
        ):
            ids = encoded.take(
                merged.indices.slice(dict_offset, len(pieces.dictionary))
            ).take(pieces.indices)
            yield ids.values.to_numpy(), ids.offsets.to_numpy()[text_offsets]

    def _encode_pieces(self, pieces: pa.Array) -> pa.LargeListArray:
        """Concatenate pieces that BPE cannot merge, encode them together, then split the ids by byte offset."""
        data, offsets = get_bytes_and_offsets(pieces)
        starts = offsets[:-1]
        can_concat = _is_token_boundary(data, starts)
        can_concat[::_PIECES_PER_TEXT] = False
        ids, _ = self._encode_whole(
            [text.tobytes().decode() for text in np.split(data, starts[~can_concat])]
        )
        return pa.LargeListArray.from_arrays(
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets), ids
        )

    def _encode_whole(self, texts: Sequence[str]) -> EncodedBatch:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.uint32
        )
        return ids, lengths_to_offsets(list(map(len, encodings)))


def _pretokenize(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts at token boundaries, and return the dictionary-encoded pieces and each text's offset into them."""
    data, text_offsets = get_bytes_and_offsets(texts)
    is_start = np.zeros(len(data) + 1, bool)
    candidates = np.flatnonzero(data < ord("A"))
    is_start[candidates] = _is_token_boundary(data, candidates)
    is_start[text_offsets] = True
    offsets = np.flatnonzero(is_start)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    pieces = pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers)
    return pieces.dictionary_encode(), np.searchsorted(offsets, text_offsets)


def _is_token_boundary(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return whether each position is a guaranteed token boundary. No whitespace has a lead byte in 0xC3-0xDF."""
    current, prev, prev2 = (data[np.maximum(positions - lag, 0)] for lag in range(3))
    follows_non_space = ~_MAY_END_SPACE[prev] | ((prev2 >= 0xC3) & (prev2 <= 0xDF))
    follows_letter = _ENDS_LETTER[prev] & ((prev < 0x80) | (prev2 == 0xC3))
    return (_IS_SPACE[current] & follows_non_space) | (
        _IS_PUNCTUATION[current] & follows_letter
    )


def _token_bytes(config: dict) -> np.ndarray | None:
    """Return the byte length of each token, indexed by id, or ``None`` if this is not a plain byte-level BPE."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    is_plain_bpe = (
        (model.get("type"), pre_tokenizer.get("type"), config["normalizer"])
        == ("BPE", "ByteLevel", None)
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(char in model["vocab"] for char in pre_tokenizers.ByteLevel.alphabet())
        and not any(
            token[option]
            for token in added_tokens
            for option in ("lstrip", "rstrip", "single_word")
        )
        and not any(
            char.isspace() or char in _PUNCTUATION
            for token in added_tokens
            for char in token["content"]
        )
    )
    if not is_plain_bpe:
        return None
    byte_lengths = {token_id: len(token) for token, token_id in model["vocab"].items()}
    byte_lengths |= {
        token["id"]: len(token["content"].encode()) for token in added_tokens
    }
    return np.array(
        [byte_lengths.get(token_id, 0) for token_id in range(max(byte_lengths) + 1)]
    )
