"""Token ids of whole texts, each distinct word tokenised once as long as it is remembered.

A tokenizer of words looks at one white-space separated word at a time, so its
ids for a text are those of the words in turn. The strings of added tokens are
found before that, in exactly their own spelling.
"""

from __future__ import annotations

import hashlib
import json
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from tokenizers import Tokenizer, pre_tokenizers

from stationstats.llm.words import SPACED, hashed_words, text_buffer

CACHED_PIECES = 100_000
CACHED_WORDS = 500_000


class WordTokenizer:
    """Ids by a ``tokenizers`` file whose words don't reach over white space and whose case matters in added tokens only.

    Letters up to U+017F are lower-cased and split here by the file's own pattern, then merged
    by the library's model; words with other or unprintable characters, or with
    the string of an added token, go through the whole tokenizer.
    """

    def __init__(self, path: str) -> None:
        self._whole = Tokenizer.from_file(path)
        self._added = [x.content for x in self._whole.get_added_tokens_decoder().values()]
        with open(path, encoding="utf-8") as file:
            steps = json.load(file)["pre_tokenizer"]["pretokenizers"]
        self._split = regex.compile(next(x["pattern"]["Regex"] for x in steps if x["type"] == "Split")).findall
        self._bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self._merge = self._whole.model.tokenize
        self._pieces: dict[str, list[int]] = {}
        self._forget()

    def _forget(self) -> None:
        self._known = np.zeros(0, np.uint64)  # hashes of the words seen so far, ascending
        self._spans = np.zeros((0, 2), np.int64)  # where the ids of each start in _ids, and their number
        self._ids = np.zeros(0, np.uint32)

    def _word(self, word: str) -> list[int]:
        ids: list[int] = []
        if word.isascii() and word.isalpha():
            pieces = (word.lower(),)
        elif word.isprintable() and (word.isascii() or max(word) <= "ſ"):
            pieces = self._split(word.lower())
        else:
            return self._whole.encode(word, add_special_tokens=False).ids
        for piece in pieces:
            known = self._pieces.get(piece)
            if known is None:
                known = [x.id for x in self._merge(piece if piece.isascii() else self._bytes(piece)[0][0])]
                if len(self._pieces) < CACHED_PIECES:
                    self._pieces[piece] = known
            ids += known
        return ids

    def _tell_apart(self, raw: bytes, words: np.ndarray, first: np.ndarray, end: np.ndarray) -> set[int]:
        """Give words with the string of an added token a hash of their exact spelling; the others' hashes ignore case.

        Returns the positions of these words.
        """
        found = set()
        for added in (x.encode() for x in self._added):
            at = raw.find(added)
            while at >= 0:
                k = int(np.searchsorted(first, at, "right")) - 1
                if at + len(added) <= end[k]:
                    found.add(k)
                    words[k] = int.from_bytes(hashlib.blake2b(raw[first[k] : end[k]], digest_size=8).digest(), "little")
                at = raw.find(added, at + len(added))
        return found

    def _learn(self, hashes: np.ndarray, ids: list[list[int]]) -> None:
        """Remember the ids of words that were not known; ``hashes`` ascend."""
        size = np.fromiter(map(len, ids), np.int64, len(ids))
        start = len(self._ids) + np.cumsum(size) - size
        at = np.searchsorted(self._known, hashes)
        self._known = np.insert(self._known, at, hashes)
        self._spans = np.insert(self._spans, at, np.stack([start, size], 1), 0)
        self._ids = np.append(self._ids, np.fromiter(chain.from_iterable(ids), np.uint32, int(size.sum())))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the n + 1 offsets of each text's ids."""
        words, at, first, end = hashed_words(texts, SPACED)
        if not len(words):
            return np.zeros(0, np.uint32), np.zeros(len(at), np.int64)
        raw = text_buffer(texts)[0].tobytes()
        exact = self._tell_apart(raw, words, first, end)
        distinct, where, codes = np.unique(words, return_index=True, return_inverse=True)
        if len(self._known) > CACHED_WORDS:
            self._forget()
        new = np.flatnonzero(~np.isin(distinct, self._known, assume_unique=True))
        texts = ((k, raw[first[k] : end[k]].decode("utf-8", "replace")) for k in where[new].tolist())
        self._learn(
            distinct[new], [self._whole.encode(x, add_special_tokens=False).ids if k in exact else self._word(x) for k, x in texts]
        )
        starts, size = self._spans[np.searchsorted(self._known, distinct)].T
        each = size[codes]
        ends = np.cumsum(each)
        out = self._ids[np.repeat(starts[codes] - (ends - each), each) + np.arange(ends[-1])]
        return out, np.concatenate([[0], ends])[at]
