"""Token ids of whole texts, with the work done once per distinct word.

A byte-level tokenizer never joins a word to the space before the next one, so
a text can be cut before each space that is followed by a visible character and
its ids are the ids of the pieces, one after the other.  ``TokenEncoder`` cuts a
block of texts that way in Arrow, sends each piece it has not met yet to the
``tokenizers`` library once, and puts the ids together with numpy.  Texts with
other runs of white space, or with the text of a special token, go to the
library whole.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
END_ID = 0

# Text handled at a time and distinct words remembered; both bound the memory
# of a task and have no effect on the ids.
BLOCK_BYTES = 4 << 20
CACHED_WORDS = 250_000

_SPACE = r"[\s\p{Z}\x0b\x1c-\x1f\x{85}]"


def tokenizer_path(path: str | None = None) -> str:
    """``path``, or the default vocabulary in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


def byte_blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``limit`` bytes; a longer text stands alone."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(texts), 0), dtype=np.int64)
    ends = np.cumsum(sizes)
    start = 0
    while start < len(sizes):
        before = ends[start] - sizes[start]
        end = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield start, end
        start = end


def ragged_take(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``flat[s : s + n]`` of every (s, n), concatenated."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return flat[np.repeat(starts - (ends - lengths), lengths) + np.arange(total)]


class TokenEncoder:
    """Encodes Arrow string arrays; each document ends with ``END_ID``."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        self.library = Tokenizer.from_file(path)
        size = self.library.get_vocab_size()
        self.opens_word = np.array([self.library.id_to_token(i).startswith("Ġ") for i in range(size)])
        special = [t.content for t in self.library.get_added_tokens_decoder().values()]
        self.irregular = "|".join([f" {_SPACE}", f"{_SPACE} $", *(pc_escape(t) for t in special)])
        self.known: dict[str, int] = {}
        self.openings: dict[str, np.ndarray] = {"": np.empty(0, dtype=np.uint32)}
        self.flat = np.empty(0, dtype=np.uint32)
        self.starts = np.empty(0, dtype=np.int64)
        self.lengths = np.empty(0, dtype=np.int64)

    def _library_ids(self, text: str) -> np.ndarray:
        return np.array(self.library.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype=np.uint32)

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Flat ids and id counts of distinct words, each preceded by a space."""
        ids = self._library_ids(" " + " ".join(words)) if words else np.empty(0, dtype=np.uint32)
        opening = np.flatnonzero(self.opens_word[ids])
        if "" not in words and len(opening) == len(words):
            return ids, np.diff(np.r_[opening, len(ids)])
        each = [self._library_ids(" " + w) for w in words]
        return np.concatenate(each), np.array([len(x) for x in each], dtype=np.int64)

    def _word_table(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(flat ids, starts, lengths) with one entry for each of ``words``."""
        at = np.fromiter(map(self.known.get, words, repeat(-1)), dtype=np.int64, count=len(words))
        missing = np.flatnonzero(at < 0)
        new_words = [words[i] for i in missing.tolist()]
        ids, counts = self._encode_words(new_words)
        new_starts = np.cumsum(counts) - counts + len(self.flat)
        starts, lengths = np.empty(len(words), dtype=np.int64), np.empty(len(words), dtype=np.int64)
        found = at >= 0
        starts[found], lengths[found] = self.starts[at[found]], self.lengths[at[found]]
        starts[missing], lengths[missing] = new_starts, counts
        flat = np.concatenate([self.flat, ids])
        room = CACHED_WORDS - len(self.known)
        if room > 0 and new_words:
            kept = counts[:room]
            self.known.update(zip(new_words[:room], range(len(self.known), len(self.known) + len(kept))))
            self.flat = flat[:len(self.flat) + int(kept.sum())].copy()
            self.starts = np.concatenate([self.starts, new_starts[:room]])
            self.lengths = np.concatenate([self.lengths, kept])
        return flat, starts, lengths

    def _opening_ids(self, word: str) -> np.ndarray:
        ids = self.openings.get(word)
        if ids is None:
            ids = self._library_ids(word)
            if len(self.openings) < CACHED_WORDS // 10:
                self.openings[word] = ids
        return ids

    def _encode_regular(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        pieces = pc.split_pattern(texts, " ")
        bounds = np.asarray(pieces.offsets, dtype=np.int64)
        coded = pieces.flatten().dictionary_encode()
        table, starts, lengths = self._word_table(coded.dictionary.to_numpy(zero_copy_only=False).tolist())
        codes = np.asarray(coded.indices)
        starts, lengths = starts[codes], lengths[codes]
        # No space stands before the first piece of a text.
        first = bounds[:-1]
        opening = pieces.flatten().take(pa.array(first)).to_numpy(zero_copy_only=False).tolist()
        first_ids = [self._opening_ids(w) for w in opening]
        sizes = np.array([len(x) for x in first_ids], dtype=np.int64)
        starts[first], lengths[first] = np.cumsum(sizes) - sizes + len(table), sizes
        ids = ragged_take(np.concatenate([table, *first_ids]), starts, lengths)
        return ids, np.add.reduceat(lengths, first)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids (uint32) of the texts in order and the number of ids of each, end ids included."""
        texts = pc.fill_null(texts, "")
        count = len(texts)
        odd = np.asarray(pc.match_substring_regex(texts, self.irregular))
        regular, lengths = np.flatnonzero(~odd), np.zeros(count, dtype=np.int64)
        flat = np.empty(0, dtype=np.uint32)
        if len(regular):
            flat, lengths[regular] = self._encode_regular(texts.take(pa.array(regular)) if odd.any() else texts)
        whole = [self._library_ids(texts[int(i)].as_py()) for i in np.flatnonzero(odd)]
        lengths[odd] = [len(x) for x in whole]
        # Lay out both kinds in row order, each followed by the end id.
        starts = np.zeros(count, dtype=np.int64)
        starts[regular] = np.cumsum(lengths[regular]) - lengths[regular]
        starts[odd] = len(flat) + np.cumsum(lengths[odd]) - lengths[odd]
        source = np.concatenate([flat, *whole])
        out = np.full(int(lengths.sum()) + count, END_ID, dtype=np.uint32)
        text_ids = np.ones(len(out), dtype=bool)
        text_ids[np.cumsum(lengths + 1) - 1] = False
        out[text_ids] = ragged_take(source, starts, lengths) if len(whole) else flat
        return out, lengths + 1


def pc_escape(text: str) -> str:
    """``text`` as a literal in a pattern of Arrow's matcher."""
    return "".join(c if c.isalnum() else "\\" + c for c in text)


@lru_cache(maxsize=1)
def shared_encoder(path: str) -> TokenEncoder:
    """One encoder for all tasks that a Python worker runs."""
    return TokenEncoder(path)
