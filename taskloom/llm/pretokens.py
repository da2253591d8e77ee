"""Text encoding with the tokenizers library, using a pre-token cache to avoid repeated work.

BPE never merges across pre-tokens, so a text's token ids are the concatenated ids of its pre-tokens. This module splits
text only at guaranteed pre-token boundaries: before whitespace that follows non-whitespace, and before ASCII
punctuation that follows a letter or digit. In prose, each resulting *piece* is a single pre-token. In other text a
piece may contain several, and the tokenizer splits it further.
"""

import json
import os
import string
import unicodedata
from array import array
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from taskloom.llm.batches import to_binary_array, flatten_binary, slice_batches

# Token ids are stored in binary columns as little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")
# Per-worker cache limits: maximum number of pieces and maximum bytes per piece.
CACHED_PIECES, CACHED_PIECE_BYTES = 600_000, 48
# Approximate input size per tokenizer call. Encodings use many times more memory than their source text.
TOKENIZER_BATCH_BYTES = 16 * 1024

# Normalizers and split pattern for which the split points described above are safe.
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
)
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_SPACE, _PUNCTUATION = 1, 2


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer in ``directory``, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def read_tokenizer_json(path: str) -> str:
    """Read a tokenizer's JSON definition. The JSON is broadcast, so executors do not need a copy of the file."""
    return Path(path).read_text(encoding="utf-8")


def _get_component_steps(component: dict | None, key: str) -> list[dict]:
    return component.get(key, [component]) if component else []


def _is_safe_to_split(config: dict) -> bool:
    """Return whether the tokenizer config guarantees that every split point is a pre-token boundary."""
    match _get_component_steps(config["pre_tokenizer"], "pretokenizers"):
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            splits_words = True
        case [split, {"type": "ByteLevel", "add_prefix_space": False}]:
            splits_words = split == _WORD_SPLIT
        case _:
            splits_words = False
    has_unsafe_added_tokens = any(
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or any(map(str.isspace, token["content"]))
        for token in config["added_tokens"]
    )
    normalizers = _get_component_steps(config["normalizer"], "normalizers")
    return (
        splits_words
        and not has_unsafe_added_tokens
        and all(step in _LOCAL_NORMALIZERS for step in normalizers)
    )


def _build_split_boundary_table() -> np.ndarray:
    """Map the two bytes before a position to a bitmask of the classes (whitespace, punctuation) that allow a split."""
    allowed = np.full((256, 256), _SPACE, np.uint8)
    for character in map(chr, range(0x3001)):
        encoded = character.encode()
        last_bytes = (encoded[-2] if len(encoded) > 1 else slice(None), encoded[-1])
        is_stable_letter = (
            character + unicodedata.normalize("NFC", character).lower()
        ).isalpha()
        if character.isspace() or character == "\N{MONGOLIAN VOWEL SEPARATOR}":
            allowed[last_bytes] = 0
        elif len(encoded) <= 2 and (is_stable_letter or character in string.digits):
            allowed[last_bytes] |= _PUNCTUATION
    return allowed


class PieceSplitter:
    """Splits texts into pieces. For an unrecognized tokenizer config, each text is treated as a single piece."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        self._allowed_after = _build_split_boundary_table()
        self._kind = np.zeros(256, np.uint8)
        if _is_safe_to_split(config):
            self._kind[list(string.whitespace.encode())] = _SPACE
            self._kind[list(string.punctuation.encode())] = _PUNCTUATION
            for token in config["added_tokens"]:
                self._kind[list(token["content"].encode()[1:])] = 0

    def cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets of the pieces in UTF-8 ``data``, including all ``text_offsets``."""
        byte_classes = self._kind[data]
        positions = np.flatnonzero(byte_classes[1:]) + 1
        allowed = self._allowed_after[data[positions - 2], data[positions - 1]]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[positions] = allowed & byte_classes[positions]
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def pieces(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Return the dictionary-encoded pieces of all texts in order, and each text's offsets into that array."""
        data, text_offsets = flatten_binary(texts)
        piece_offsets = self.cuts(data, text_offsets)
        return to_binary_array(
            data, piece_offsets
        ).dictionary_encode(), np.searchsorted(piece_offsets, text_offsets)


def _to_pylist(values: pa.Array) -> list:
    """Convert a string or binary array to a list, several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


class _BinaryBuffer:
    """Append-only contiguous storage for byte strings that grows in place. Entry 0 is the empty string."""

    def __init__(self):
        self._data = bytearray()
        self._bounds = array("q", [0, 0])

    def __len__(self) -> int:
        return len(self._bounds) - 1

    def extend(self, values: pa.Array) -> None:
        data, offsets = flatten_binary(values)
        self._bounds.frombytes((offsets[1:] + len(self._data)).tobytes())
        self._data += data.tobytes()

    def take(self, numbers: np.ndarray | pa.Array) -> pa.LargeBinaryArray:
        buffers = [None, pa.py_buffer(self._bounds), pa.py_buffer(self._data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).take(
            numbers
        )


class PieceCache:
    """Caches token ids of short pieces in flat buffers, since Python objects would use several times more memory.

    The cache is direct-mapped: each piece hashes to exactly one slot. Entries are never evicted on a collision or when
    the cache is full, because a piece first seen late in the input is likely to be rare.
    """

    def __init__(self):
        self._pieces = _BinaryBuffer()
        self._ids = _BinaryBuffer()
        # Free slots point to entry 0: the empty piece, which has no token ids.
        self._entries = np.zeros(3 * CACHED_PIECES, np.int32)

    def _slots(self, pieces: pa.Array) -> np.ndarray:
        return np.fromiter(map(hash, _to_pylist(pieces)), np.int64, len(pieces)) % len(
            self._entries
        )

    def get(self, pieces: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
        """Return the token ids of each piece, or null on a cache miss."""
        entries = self._entries[self._slots(pieces)]
        return self._ids.take(
            pc.if_else(pc.equal(self._pieces.take(entries), pieces), entries, None)
        )

    def add(self, pieces: pa.LargeBinaryArray, ids: pa.LargeBinaryArray) -> None:
        """Cache the token ids of short pieces that hash to a free slot, up to the remaining capacity."""
        if remaining_capacity := CACHED_PIECES + 1 - len(self._pieces):
            short_indices = np.flatnonzero(
                pc.binary_length(pieces).to_numpy() <= CACHED_PIECE_BYTES
            )
            slots, first_indices = np.unique(
                self._slots(pieces.take(short_indices)), return_index=True
            )
            free_indices = np.flatnonzero(self._entries[slots] == 0)[
                :remaining_capacity
            ]
            self._entries[slots[free_indices]] = len(self._pieces) + np.arange(
                len(free_indices)
            )
            self._pieces.extend(pieces.take(short_indices[first_indices[free_indices]]))
            self._ids.extend(ids.take(short_indices[first_indices[free_indices]]))


class PieceEncoder:
    """Caching encoder that matches the tokenizer's output without added special tokens, truncation or padding."""

    def __init__(self, tokenizer_json: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.cutter = PieceSplitter(tokenizer_json)
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cache = PieceCache()

    def _ask_library(self, pieces: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
        encoded = []
        for batch in slice_batches(
            [pa.record_batch({"text": pieces.cast(pa.large_string())})],
            size=TOKENIZER_BATCH_BYTES,
        ):
            encodings = self._tokenizer.encode_batch_fast(
                _to_pylist(batch["text"]), add_special_tokens=False
            )
            encoded += [array("I", encoding.ids).tobytes() for encoding in encodings]
        return pa.array(encoded, pa.large_binary())

    def _ids_of(self, pieces: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
        cached_ids = self._cache.get(pieces)
        uncached_pieces = pieces.filter(cached_ids.is_null())
        new_ids = self._ask_library(uncached_pieces)
        self._cache.add(uncached_pieces, new_ids)
        return pc.replace_with_mask(cached_ids, cached_ids.is_null(), new_ids)

    def encode_pieces(self, pieces: list[bytes]) -> list[bytes]:
        """Return the packed token ids of each piece."""
        return _to_pylist(self._ids_of(pa.array(pieces, pa.large_binary())))

    def encode(self, texts: pa.Array) -> pa.LargeBinaryArray:
        """Return the packed token ids of each text."""
        pieces, text_offsets = self.cutter.pieces(texts)
        ids, piece_offsets = flatten_binary(
            self._ids_of(pieces.dictionary).take(pieces.indices)
        )
        return to_binary_array(ids, piece_offsets[text_offsets])
