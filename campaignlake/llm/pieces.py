"""Exact tokenization by looking up pieces: a text's pre-tokens are encoded once and then remembered.

Byte-pair tokenizers cut a text into pre-tokens and encode each by itself, so a text's tokens are its
pre-tokens' tokens in order. Texts repeat their pre-tokens, which makes a look-up far cheaper than
encoding. Only texts of plain Latin characters are cut here; any other text, and any that could hold a
special token, is encoded whole by the tokenizer library.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from campaignlake.llm.textbytes import ByteHashes, TextSlice

_LETTERS = "a-zA-Z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-įı-ſ"
_DIGITS = "0-9\xb2\xb3\xb9\xbc-\xbe"
_NOT_PLAIN = re.compile("[^\t\n\r -~\xa1-įı-ſ]|<\\|")

#: How byte-level tokenizers cut plain text: words take the space before them.
SPACED_PIECES = re.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{_LETTERS}]+| ?[{_DIGITS}]+| ?[^\s{_LETTERS}{_DIGITS}]+|\s+(?!\S)|\s+"
)
#: Pieces that a worker remembers beside the frequent ones before it starts afresh.
MOST_REMEMBERED = 700_000

#: Pieces that are encoded at once.
_ENCODED_TOGETHER = 5_000


def _without_cutting(tokenizer_json: str) -> Tokenizer:
    """The tokenizer for single pre-tokens that are normalized already."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.normalizer = normalizers.Sequence([])
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    return tokenizer


class PieceCoder:
    """Gives for each text ``join`` of what ``value`` makes of its pieces' token ids.

    ``cut`` splits a plain text into the tokenizer's normalized pre-tokens. ``frequent`` holds values that are known
    from the start and never forgotten.
    """

    def __init__(self, tokenizer_json: str, cut: Callable, value: Callable, join: Callable, frequent: dict | None = None):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._of_pieces = _without_cutting(tokenizer_json)
        self._cut, self._value, self._join = cut, value, join
        self._frequent = frequent or {}
        self._known = dict(self._frequent)

    def _encode(self, tokenizer: Tokenizer, texts: list[str]) -> Iterator:
        for k in range(0, len(texts), _ENCODED_TOGETHER):
            part = texts[k : k + _ENCODED_TOGETHER]
            yield from [self._value(x.ids) for x in tokenizer.encode_batch_fast(part, add_special_tokens=False)]

    def __call__(self, texts: list[str]) -> list:
        whole = {k for k, text in enumerate(texts) if _NOT_PLAIN.search(text)}
        cut = [[] if k in whole else self._cut(text) for k, text in enumerate(texts)]
        pieces = set().union(*cut)
        missing = list(pieces.difference(self._known))
        if len(self._known) + len(missing) > MOST_REMEMBERED + len(self._frequent):
            self._known = dict(self._frequent)
            missing = list(pieces.difference(self._known))
        self._known.update(zip(missing, self._encode(self._of_pieces, missing), strict=True))
        known = self._known.__getitem__
        encoded = self._encode(self._tokenizer, [texts[k] for k in sorted(whole)])
        return [self._join([next(encoded)] if k in whole else map(known, part)) for k, part in enumerate(cut)]


class WordCoder:
    """Token ids of texts for tokenizers that drop white space, such as ``word_bpe`` files.

    Words are found and compared by their bytes, so a slice of texts costs one look-up per different
    word. A word here is a run of letters or of other characters; what follows an apostrophe stays with
    it, since some tokenizers know endings like 's.
    """

    #: By byte: 0 white space, 1 part of a letter, 2 other, 3 not plain.
    _KINDS = np.array(
        [3 if b < 32 or b == 127 or b >= 0xC6 or b in (0xC0, 0xC1, 0xC2) else 1 if b >= 128 or chr(b).isalpha() else 2 for b in range(256)],
        np.uint8,
    )
    _KINDS[[9, 10, 13, 32]] = 0
    #: Two bytes that are no letter, or a letter that changes its length in lower case; and how special tokens begin.
    _ODD_PAIRS = tuple(text.encode() for text in ("\xd7", "\xf7", "\u0130", "<|"))

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._of_letters = _without_cutting(tokenizer_json)
        self._forget()

    def _forget(self) -> None:
        self._known: dict[int, int] = {}
        self._ids = np.zeros(0, np.uint32)
        self._starts = np.zeros(1, np.int64)

    def _encode(self, texts: list[str], tokenizer: Tokenizer | None = None) -> Iterator[list[int]]:
        tokenizer = tokenizer or self._tokenizer
        for k in range(0, len(texts), _ENCODED_TOGETHER):
            part = tokenizer.encode_batch_fast(texts[k : k + _ENCODED_TOGETHER], add_special_tokens=False)
            yield from [x.ids for x in part]

    def _learn(self, hashes: list[int], words: list[str]) -> None:
        letters = [k for k, word in enumerate(words) if word.isalpha()]
        others = [k for k, word in enumerate(words) if not word.isalpha()]
        ids = [*self._encode([words[k].lower() for k in letters], self._of_letters), *self._encode([words[k] for k in others])]
        first = len(self._known)
        self._known.update(zip([hashes[k] for k in letters + others], range(first, first + len(ids)), strict=True))
        ends = self._starts[-1] + np.cumsum([len(x) for x in ids], dtype=np.int64)
        self._starts = np.concatenate([self._starts, ends])
        self._ids = np.concatenate([self._ids, np.fromiter(chain.from_iterable(ids), np.uint32)])

    def __call__(self, text: TextSlice) -> list[np.ndarray]:
        """The ids of each row's text."""
        data, starts = text.data, text.starts
        kinds = np.zeros(len(data) + 2, np.uint8)
        kinds[1:-1] = self._KINDS[data]
        odd = kinds[1:-1] == 3
        for first, second in self._ODD_PAIRS:
            odd[:-1] |= (data[:-1] == first) & (data[1:] == second)
        whole = np.unique(np.searchsorted(starts, np.flatnonzero(odd), "right") - 1)
        cuts = kinds[1:] != kinds[:-1]
        cuts[1:-1] &= (data[:-1] != ord("'")) | (kinds[2:-1] == 0)
        cuts[starts] = True
        cuts = np.flatnonzero(cuts)
        begins, ends = cuts[:-1], cuts[1:]
        filled = kinds[begins + 1] > 0
        begins, ends = begins[filled], ends[filled]

        hashes, where, each = np.unique(ByteHashes(data).of(begins, ends), return_index=True, return_inverse=True)
        if len(self._known) + len(hashes) > MOST_REMEMBERED:
            self._forget()
        hashes = hashes.tolist()
        missing = [k for k, value in enumerate(hashes) if value not in self._known]
        content = data.tobytes()
        if missing:
            words = [content[begins[k] : ends[k]].decode(errors="replace") for k in where[missing]]
            self._learn([hashes[k] for k in missing], words)
        slots = np.fromiter(map(self._known.__getitem__, hashes), np.int64, len(hashes))[each]
        firsts = self._starts[slots]
        counts = self._starts[slots + 1] - firsts
        until = np.zeros(len(counts) + 1, np.int64)
        np.cumsum(counts, out=until[1:])
        ids = self._ids[np.repeat(firsts - until[:-1], counts) + np.arange(until[-1])]
        rows = np.split(ids, until[np.searchsorted(begins, starts[1:-1])]) if text.n_rows > 1 else [ids]
        for k, found in zip(whole, self._encode([content[starts[k] : starts[k + 1]].decode() for k in whole]), strict=True):
            rows[k] = np.array(found, np.uint32)
        return rows


_coders: dict[str, object] = {}


def kept_in_worker(name: str, make: Callable[[], object]) -> object:
    """What ``make`` returns, kept by this worker process from one task to the next."""
    if name not in _coders:
        _coders.clear()
        _coders[name] = make()
    return _coders[name]
