"""Token ids of whole text columns; each different word is tokenised once per task.

Texts are cut where tokenizers of words always cut too: before a blank that
starts a word, between an ASCII letter and a sign, and after a single line end.  The ids of the parts
joined together are therefore those of the whole text.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import lru_cache
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from roadflow.llm.words import text_slices

KEPT_IDS = 8_000_000
SLICE_BYTES = 1 << 22
ENCODED_TOGETHER = 4096
# Bytes that begin no white space: ASCII signs, and UTF-8 lead bytes but those of U+0085, U+00A0 and the wide blanks.
_BEGINS_WORD = np.array([32 < b < 127 or (b >= 0xC3 and b not in (0xE1, 0xE2, 0xE3)) for b in range(256)])
_LETTER = np.array([b < 128 and chr(b).isalpha() for b in range(256)])
_SIGN = np.array([32 < b < 127 and not chr(b).isalnum() for b in range(256)])
_VISIBLE = _LETTER | _SIGN
_ID = attrgetter("id")
# Letters that tokenizers turn into other ones by themselves, whatever stands around them.
_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïñòóôõöøùúûüýабвгдежзийклмнопрстуфхцчшщъыьэюяё"


def gathered(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``values[start : start + size]`` of all the ranges, joined together."""
    shift = starts - np.cumsum(sizes) + sizes
    return values[np.arange(int(sizes.sum())) + np.repeat(shift, sizes)]


@lru_cache(maxsize=1)
def _tokenizer(path: str) -> Tokenizer:
    """The tokenizer alone, whose size is fixed, is kept by a Python worker."""
    return Tokenizer.from_file(path)


class TextEncoder:
    """Ids of texts by one tokenizer.  It remembers at most about KEPT_IDS ids, so make one for each task."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        self._tokenizer = _tokenizer(path)
        self._begins, self._sign = _BEGINS_WORD.copy(), _SIGN.copy()
        for control in self._tokenizer.get_added_tokens_decoder().values():
            signs = [b for b in control.content.encode() if _SIGN[b]]
            self._begins[control.content.encode()[0]] = self._sign[signs] = False  # control tokens stay whole
        self._before = self._sign.copy()
        self._before[ord("'")] = False  # it can start a word, as in 's
        # What the model reads for each letter, and for a blank before a word.
        self._forms = str.maketrans({c: self._form(c) for c in _LETTERS} | {" ": self._form(" a").removesuffix(self._form("a"))})
        self._forget()

    def _form(self, word: str) -> str:
        normalizer = self._tokenizer.normalizer
        (form, _), = self._tokenizer.pre_tokenizer.pre_tokenize_str(normalizer.normalize_str(word) if normalizer else word)
        return form

    def _forget(self) -> None:
        self._parts = pa.array([], pa.large_string())
        self._starts, self._sizes, self._ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def _learn(self, parts: pa.Array) -> np.ndarray:
        """Tokenise new parts; their rows among the known ones."""
        plain = pc.match_substring_regex(parts, f"^ ?[{_LETTERS}]+$").to_numpy(zero_copy_only=False)
        others = parts.filter(~plain)
        # Flat arrays instead of a list for each word, which Python's garbage collector would visit again and again.
        ids, sizes = array("I"), array("q")
        words = "\n".join(parts.filter(plain).to_pylist()).translate(self._forms)
        for tokens in map(self._tokenizer.model.tokenize, words.split("\n") if words else ()):
            sizes.append(len(tokens))
            ids.extend(map(_ID, tokens))
        for at in range(0, len(others), ENCODED_TOGETHER):
            some = others[at : at + ENCODED_TOGETHER].to_pylist()
            for encoded in self._tokenizer.encode_batch_fast(some, add_special_tokens=False):
                sizes.append(len(encoded))
                ids.extend(encoded.ids)
        rows = np.empty(len(parts), np.int64)
        rows[np.argsort(~plain, kind="stable")] = np.arange(len(self._sizes), len(self._sizes) + len(parts))
        self._parts = pa.concat_arrays([self._parts, parts.filter(plain), others])
        self._sizes = np.append(self._sizes, np.asarray(sizes, np.int64))
        self._starts = np.cumsum(self._sizes) - self._sizes
        self._ids = np.append(self._ids, np.asarray(ids, np.uint32))
        return rows

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(ids, ends) of some texts at a time, in order: text ``i`` of them has ``ids[ends[i]:ends[i + 1]]``.  Null texts have none."""
        for _, data, ends in text_slices(texts, SLICE_BYTES):
            cut = np.zeros(len(data) + 1, bool)
            before, at = data[:-1], data[1:]
            cut[: len(at)] = (before == 32) & self._begins[at]
            cut[1 : len(at) + 1] |= (_LETTER[before] & self._sign[at]) | (self._before[before] & _LETTER[at])
            cut[2 : len(at) + 1] |= _VISIBLE[data[:-2]] & (before[1:] == 10) & _LETTER[at[1:]]
            cut[ends] = True
            starts = np.flatnonzero(cut)
            parts = pa.Array.from_buffers(pa.large_string(), len(starts) - 1, [None, pa.py_buffer(starts), pa.py_buffer(data)])
            coded = parts.dictionary_encode()
            if len(self._ids) > KEPT_IDS:
                self._forget()
            known = pc.index_in(coded.dictionary, self._parts)
            new = known.is_null().to_numpy(zero_copy_only=False)
            rows = known.fill_null(0).to_numpy().astype(np.int64)
            if new.any():
                rows[new] = self._learn(coded.dictionary.filter(new))
            rows = rows[coded.indices.to_numpy()]
            sizes = self._sizes[rows]
            reached = np.concatenate([[0], np.cumsum(sizes)])
            yield gathered(self._ids, self._starts[rows], sizes), reached[np.searchsorted(starts, ends)]
