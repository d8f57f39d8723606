"""A byte-level BPE vocabulary as flat arrays. At about the size of its file, it is small enough to ship with tasks."""

import functools
import json
import os
import sys
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from floodrate.llm.batches import flatten_bytes

DEFAULT_FILE = "byte_bpe_50k.json"
NO_MERGE = np.iinfo(np.int32).max

# Character classes used in pre-tokenization.
OTHER, LETTER, NUMBER, BLANK = range(4)
_CHARACTER_CLASS_PATTERNS = {LETTER: r"\p{L}+", NUMBER: r"\p{N}+", BLANK: r"\s+"}

# Vocabulary files map these bytes to their own code points, and all other bytes to code points starting at 256.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """BPE tokens and merge rules. A merge's rank is its index in ``merges``; lower ranks apply first."""

    tokens: pa.Array  # token bytes, indexed by token id
    byte_ids: np.ndarray  # token id of each single byte
    merges: np.ndarray  # one row per rank: left id, right id, merged id
    pair_keys: (
        np.ndarray
    )  # merge pairs packed into sorted integer keys, followed by a sentinel
    pair_ranks: np.ndarray  # merge rank of each pair key
    joinable: np.ndarray  # whether two bytes are adjacent in any token
    specials: dict[bytes, int]  # special tokens, each always encoded as a single id
    character_kinds: np.ndarray  # character class of each code point

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each id pair, or ``NO_MERGE``, using one binary search per distinct pair."""
        pairs = pa.array(_pair_keys(left, right)).dictionary_encode()
        keys = pairs.dictionary.to_numpy()
        key_idx = np.searchsorted(self.pair_keys, keys)
        return np.where(
            self.pair_keys[key_idx] == keys, self.pair_ranks[key_idx], NO_MERGE
        )[pairs.indices.to_numpy()]


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Read a byte-level BPE file of the ``tokenizers`` library; by default ``$TOKENIZER_DIR/byte_bpe_50k.json``.

    Only the calling process needs the file. Other kinds of tokenizer are refused with a ``ValueError``.
    """
    return _load(str(path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)))


@functools.lru_cache(maxsize=4)
def _load(path: str) -> Vocabulary:
    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    if not _is_plain_byte_level(spec):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    ids = spec["model"]["vocab"]
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in spec["model"]["merges"]
    )
    merges = np.array(
        [(ids[left], ids[right], ids[left + right]) for left, right in pairs], np.int32
    ).reshape(-1, 3)
    if not _is_topologically_ordered(merges):
        raise ValueError(f"{path} makes a token twice, or uses one before making it")

    non_printable_bytes = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
    byte_decoder = {byte: byte for byte in _PRINTABLE_BYTES} | dict(
        enumerate(non_printable_bytes, start=256)
    )
    regular_tokens = {
        token.translate(byte_decoder).encode("latin-1"): token_id
        for token, token_id in ids.items()
    }
    special_tokens = {
        added["content"].encode(): added["id"] for added in spec["added_tokens"]
    }
    id_to_token = {
        token_id: token
        for token, token_id in (*regular_tokens.items(), *special_tokens.items())
    }
    tokens = pa.array(
        [id_to_token.get(token_id, b"") for token_id in range(max(id_to_token) + 1)],
        pa.large_binary(),
    )

    data, offsets = flatten_bytes(tokens)
    joinable = np.zeros((256, 256), bool)
    joinable[data[offsets[merges[:, 0] + 1] - 1], data[offsets[merges[:, 1]]]] = True
    keys = _pair_keys(merges[:, 0], merges[:, 1])
    return Vocabulary(
        tokens=tokens,
        byte_ids=np.array(
            [regular_tokens[bytes([byte])] for byte in range(256)], np.int32
        ),
        merges=merges,
        pair_keys=np.append(np.sort(keys), np.iinfo(np.int64).max),
        pair_ranks=np.append(np.argsort(keys), NO_MERGE).astype(np.int32),
        joinable=joinable,
        specials=special_tokens,
        character_kinds=_classify_characters(),
    )


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def _is_plain_byte_level(spec: dict) -> bool:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    unsupported_options = [
        spec.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            added[option]
            for added in spec["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    return (
        model.get("type") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and not any(unsupported_options)
    )


def _is_topologically_ordered(merges: np.ndarray) -> bool:
    ranks = np.arange(len(merges))
    creation_ranks = np.full(merges.max(initial=0) + 1, -1)
    creation_ranks[merges[:, 2]] = ranks
    return bool(
        (creation_ranks[merges[:, 2]] == ranks).all()
        and (creation_ranks[merges[:, :2]] < ranks[:, None]).all()
    )


@functools.cache
def _classify_characters() -> np.ndarray:
    """Classify code points with the ``tokenizers`` regex engine, since Python's may use a different Unicode version."""
    codepoints = np.arange(sys.maxunicode + 1, dtype="<u4")
    codepoints[0xD800:0xE000] = 0
    all_chars = codepoints.tobytes().decode("utf-32-le")
    char_classes = np.full(len(codepoints), OTHER, np.uint8)
    for char_class, pattern in _CHARACTER_CLASS_PATTERNS.items():
        for _, (start, end) in Split(
            Regex(pattern), "removed", invert=True
        ).pre_tokenize_str(all_chars):
            char_classes[start:end] = char_class
    return char_classes
