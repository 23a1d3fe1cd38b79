"""Encode texts using a ``tokenizers`` definition file, caching token ids per distinct word."""

import os
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers

from trackmill.llm import arrays

TOKENIZER_DIR_VARIABLE = "TOKENIZER_DIR"

_REMEMBERED_BYTES = 16 << 20
_BYTES_PER_CALL = 1 << 16
# Latin, Greek and Cyrillic letters.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x530))))
_TRAILING_PUNCTUATION = b".,;:!?#$%&*"
# Covers each kind of whitespace next to letters, digits, combining marks and punctuation.
_PROBE_TEXT = (
    " It's  a\ttest,\n\nof 12 Étés \u0301   and 日本 \r\n 's !"
    f" camelCase? e.g.'s ΟΣ x.\n{_LETTERS} {_LETTERS[::-1]}!!  "
)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path to ``name`` in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get(TOKENIZER_DIR_VARIABLE)
    if not folder:
        raise ValueError(
            f"set {TOKENIZER_DIR_VARIABLE} to the folder that holds {name}"
        )
    return Path(folder, name)


@dataclass(frozen=True)
class Tokenizer:
    """A tokenizer's JSON definition and end-of-text token id, serialised with each task.

    A special token that appears literally in a text is encoded as its own id, matching the
    ``tokenizers`` library, unless ``special_tokens_as_text`` is set.
    """

    definition: str
    end_id: int
    special_tokens_as_text: bool = False

    @classmethod
    def from_file(cls, path: Path | str, end_id: int, **options: bool) -> "Tokenizer":
        """Load the definition from a file. Only the calling process needs access to it."""
        return cls(Path(path).read_text(encoding="utf-8"), end_id, **options)


class Encoder:
    """Per-task text encoder with a word-level cache.

    Most tokenizers never merge a word with trailing whitespace or punctuation, so texts are split
    at those boundaries and only uncached words are encoded. Purely alphabetic words are normalised
    with the library's per-letter mapping and passed directly to the tokenizer's model. If these
    optimisations change the ids of a probe text, the encoder falls back to encoding whole texts.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._library = tokenizers.Tokenizer.from_str(tokenizer.definition)
        self._library.no_truncation()
        self._library.no_padding()
        self._library.encode_special_tokens = tokenizer.special_tokens_as_text
        if isinstance(self._library.model, tokenizers.models.BPE):
            # Words are already cached here, and the model's own cache would outlive the task.
            self._library.model._resize_cache(0)
        self._end_id = tokenizer.end_id
        self.largest_id = max(*self._library.get_vocab().values(), tokenizer.end_id)

        self._spellings = _build_normalization_map(self._library)
        added_tokens = [
            token.content for token in self._library.get_added_tokens_decoder().values()
        ]
        probe = arrays.as_bytes(
            pa.array([" x".join([*added_tokens, *added_tokens, _PROBE_TEXT])])
        )
        self._cuts_words = True
        self._forget()
        self._cuts_words = np.array_equal(
            self.encode(probe)[0][:-1], self._run_library(probe)[0]
        )
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's token ids, followed by the end id, as a ragged uint32 array."""
        content, offsets = arrays.flatten_bytes(texts)
        word_offsets = (
            _find_word_boundaries(content, offsets)
            if self._cuts_words
            else np.unique(offsets)
        )
        words = arrays.binary_array(content, word_offsets).dictionary_encode()
        cache_indices = self._remember(words.dictionary)[words.indices.to_numpy()]
        lengths = np.diff(self._bounds)[cache_indices]
        ids = self._ids[arrays.spread(self._bounds[cache_indices], lengths)]
        id_offsets = arrays.lengths_to_offsets(lengths)[
            np.searchsorted(word_offsets, offsets)
        ]
        return np.insert(ids, id_offsets[1:], self._end_id), id_offsets + np.arange(
            len(id_offsets)
        )

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_binary())
        self._ids = np.zeros(0, "<u4")
        self._bounds = np.zeros(1, np.int64)

    def _remember(self, words: pa.Array) -> np.ndarray:
        """Return each word's cache index, encoding and caching any missing words."""
        if self._words.nbytes > _REMEMBERED_BYTES:
            self._forget()
        cache_indices = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        misses = np.flatnonzero(cache_indices < 0)
        is_alpha = np.zeros(len(misses), bool)
        if self._cuts_words and self._spellings:
            strings = words.take(misses).view(pa.large_string())
            letters = "".join(map(chr, self._spellings)).replace(" ", "")
            is_alpha = np.asarray(pc.match_substring_regex(strings, f"^ [{letters}]+$"))
        for indices, encode_fn in (
            (misses[is_alpha], self._run_model),
            (misses[~is_alpha], self._run_library),
        ):
            cache_indices[indices] = len(self._words) + np.arange(len(indices))
            ids, offsets = encode_fn(words.take(indices))
            self._words = pa.concat_arrays([self._words, words.take(indices)])
            self._bounds = np.append(self._bounds, len(self._ids) + offsets[1:])
            self._ids = np.append(self._ids, ids)
        return cache_indices

    def _run_model(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        normalized = (
            arrays.flatten_bytes(words)[0].tobytes().decode().translate(self._spellings)
        )
        ids, offsets = [], [0]
        for tokens in map(self._library.model.tokenize, normalized.split("\0")[1:]):
            ids += [token.id for token in tokens]
            offsets.append(len(ids))
        return np.array(ids, "<u4"), np.array(offsets)

    def _run_library(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids: list[list[int]] = []
        for batch_slice in arrays.slices(words, _BYTES_PER_CALL):
            strings = [
                word.decode(errors="replace") for word in words[batch_slice].to_pylist()
            ]
            encodings = self._library.encode_batch_fast(
                strings, add_special_tokens=False
            )
            ids += [encoding.ids for encoding in encodings]
        lengths = np.fromiter(map(len, ids), np.int64)
        return np.fromiter(chain.from_iterable(ids), "<u4"), arrays.lengths_to_offsets(
            lengths
        )


def _build_normalization_map(tokenizer: tokenizers.Tokenizer) -> dict[int, str]:
    """Map mid-word letters and the leading space (NUL-prefixed) to their model input form."""

    def pre_tokenize(text: str) -> list[str]:
        text = (
            tokenizer.normalizer.normalize_str(text)
            if tokenizer.normalizer is not None
            else text
        )
        return [piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    if tokenizer.pre_tokenizer is None:
        return {}
    prefix = "".join(pre_tokenize(" a"))
    pieces_by_code = {ord(letter): pre_tokenize(f" a{letter}a") for letter in _LETTERS}
    char_map = {
        code: pieces[0][len(prefix) : -1]
        for code, pieces in pieces_by_code.items()
        if len(pieces) == 1
    }
    return char_map and {ord(" "): f"\0{prefix[:-1]}", **char_map}


def _find_word_boundaries(content: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Find text boundaries, whitespace after visible characters, and punctuation after letters."""
    is_space = arrays.is_space(content)
    # Non-ASCII spaces have lead byte 0xC2 or 0xE1 to 0xE3, so never split after such characters.
    ends_visible = (content > 0x20) & (content < 0x7F)
    ends_visible[1:] |= (content[:-1] >= 0xC3) & (content[:-1] < 0xE0)
    ends_visible[2:] |= (content[:-2] == 0xE0) | (content[:-2] >= 0xE4) & (
        content[:-2] < 0xF0
    )
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[1:-1] = ends_visible[:-1] & is_space[1:]
    is_letter = (content | 0x20) - np.uint8(ord("a")) < 26
    is_punctuation = np.isin(
        content, np.frombuffer(_TRAILING_PUNCTUATION, np.uint8), kind="sort"
    )
    is_boundary[1:-1] |= is_letter[:-1] & is_punctuation[1:]
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)
