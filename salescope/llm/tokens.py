"""Token ids of whole texts by a tokenizer file.

Most words of a corpus occur many times. Both supported kinds of tokenizer split a text at
each single space before they look for tokens, so each distinct word is encoded once and its
ids are remembered; the ids of a text are those of its words in a row. Where tokens can hold
spaces, texts with a space among other white space, which may stay together, are encoded whole.
"""

from __future__ import annotations

import os
import re
import string
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: A Python worker remembers about twice as many words: those it met last.
MEMORY_WORDS = 250_000
#: Parts words from each other when many are encoded at once; texts that hold it are encoded whole.
_PART = "\x01"
#: A letter and a sign after it, between which a tokenizer that drops spaces always splits. Only letters that
#: stay letters in any normal form and case: a mark that comes off one would share a token with the sign.
_SIGN_AFTER_LETTER = "([A-Za-zÀ-ÖØ-öø-įı-ɏΑ-ΡΣ-ώЀ-ҁ])([.,;:!?])"
_BETWEEN_SPACES = re.compile(r" \s(?<=\s \s)")
_IDS = np.dtype("<u4")
os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task on every core already


def _slices(ids: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Iterator[bytes]:
    data = ids.tobytes()
    return (data[s:e] for s, e in zip((starts * 4).tolist(), (ends * 4).tolist()))


class WordTokenizer:
    """Encodes texts as lists of ids, each distinct word once."""

    def __init__(self, tokenizer_json: str, memory_words: int = MEMORY_WORDS):
        self.memory_words = memory_words
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.apart = [_PART, *(t.content for t in self.tokenizer.get_added_tokens_decoder().values())]
        self.part_ids = self.tokenizer.encode(f" {_PART}", add_special_tokens=False).ids
        #: Tokens that begin with a space, which byte-level tokenizers write so; others drop it.
        self.spaced = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.spaced[[i for token, i in self.tokenizer.get_vocab().items() if token.startswith("Ġ")]] = True
        self.keeps_spaces = self.spaced[self.part_ids[0]]
        self.model = self.tokenizer.model
        self.folds_case = not self.keeps_spaces and self._pieces(string.ascii_letters) == [string.ascii_lowercase * 2]
        self.words: dict[str, bytes] = {}  # as encoded after a space
        self.older: dict[str, bytes] = {}

    def _pieces(self, text: str) -> list[str]:
        """What the tokenizer's model gets to see of a text."""
        normalizer, splitter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer else text
        return [piece for piece, _ in splitter.pre_tokenize_str(text)] if splitter else [text]

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, _IDS).tobytes()

    def _encode_joined(self, groups: list[list[str]], between: str) -> Iterator[np.ndarray]:
        joined = ["".join(f" {w}{between}" for w in words) for words in groups]
        return (np.array(e.ids, _IDS) for e in self.tokenizer.encode_batch_fast(joined, add_special_tokens=False))

    def _parted(self, words: list[str]) -> Iterator[bytes]:
        """Ids of each word of a group, told apart by a sign between them."""
        for ids in self._encode_joined([words], f" {_PART}"):
            ends = np.flatnonzero(ids == self.part_ids[-1]) + 1
            yield from _slices(ids, np.r_[0, ends[:-1]], ends - len(self.part_ids))

    def _learn(self, words: list[str]) -> Iterator[bytes]:
        """Ids of each word as it is encoded after a space."""
        groups = [words[k:k + 128] for k in range(0, len(words), 128)]
        if not self.keeps_spaces:
            for group in groups:
                yield from self._parted(group)
            return
        for group, ids in zip(groups, self._encode_joined(groups, "")):
            starts = np.flatnonzero(self.spaced[ids])
            # Fewer starts than words: a space shares a token with white space of the word before.
            yield from (_slices(ids, starts, np.r_[starts[1:], len(ids)]) if len(starts) == len(group)
                        else self._parted(group))

    def _new_ids(self, words: list[str]) -> Iterator[bytes]:
        """Ids of words not met before. Where case is folded, the model takes plain letters as they are in lower case."""
        if not self.folds_case:
            return self._learn(words)
        plain = [w.isascii() and w.isalpha() for w in words]
        others = self._learn([w for w, p in zip(words, plain) if not p])
        tokenize = self.model.tokenize
        return (array("I", [t.id for t in tokenize(w.lower())]).tobytes() if p else next(others)
                for w, p in zip(words, plain))

    def _ids_after_space(self, words: list[str]) -> list[bytes]:
        found = list(map(self.words.get, words))
        missing = [i for i, ids in enumerate(found) if ids is None]
        for i, ids in zip(missing, map(self.older.get, [words[i] for i in missing])):
            found[i] = ids
        new = [i for i in missing if found[i] is None]
        # A word with the sign that parts words comes from a text that is encoded whole.
        for i, ids in zip(new, self._new_ids([words[i] for i in new])):
            found[i] = ids
        if len(self.words) > self.memory_words:
            self.words, self.older = {}, self.words
        self.words.update((words[i], found[i]) for i in missing)
        return found

    def _separable(self, text: str) -> bool:
        together = self.keeps_spaces and (text[-2:].isspace() or _BETWEEN_SPACES.search(text))
        return not (together or any(a in text for a in self.apart))

    def encode(self, texts: list[str], end_id: int) -> pa.ListArray:
        """Ids of each whole text, then `end_id`."""
        plain = texts
        if not self.keeps_spaces:  # all white space is alike then
            plain = [t.replace("\n", " ") for t in texts]
        if self.folds_case:  # other texts may have marks that join a letter in one case only
            plain = [t.lower() if t.isascii() else t for t in plain]
        separable = [self._separable(t) and self._separable(p) for t, p in zip(texts, plain)]
        parted = pa.array([p if s else "" for p, s in zip(plain, separable)], pa.large_string())
        if not self.keeps_spaces:
            parted = pc.replace_substring_regex(parted, _SIGN_AFTER_LETTER, r"\1 \2")
        split = pc.split_pattern(parted, " ")
        starts = split.offsets.to_numpy()
        coded = split.flatten().dictionary_encode()
        words, codes = coded.dictionary.to_numpy(zero_copy_only=False).tolist(), coded.indices.to_numpy().copy()
        # Encoded as they stand: inseparable texts and, where spaces count, first words, which no space precedes.
        opening = [i for i, s in enumerate(separable) if self.keeps_spaces or not s]
        codes[starts[opening]] = len(words) + np.arange(len(opening))
        known = [*self._ids_after_space(words),
                 *(self._whole(texts[i].partition(" ")[0] if separable[i] else texts[i]) for i in opening),
                 np.array([end_id], _IDS).tobytes()]
        codes = np.insert(codes, starts[1:], len(known) - 1)

        _, ends, ids = pa.array(known, pa.large_binary()).take(pa.array(codes)).buffers()
        text_ends = np.frombuffer(ends, np.int64)[starts[1:] + np.arange(1, len(texts) + 1)] // 4
        offsets = np.r_[0, text_ends]
        values = pa.Array.from_buffers(pa.int32(), int(offsets[-1]), [None, ids])
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


@lru_cache(maxsize=2)
def word_tokenizer(tokenizer_json: str, memory_words: int = MEMORY_WORDS) -> WordTokenizer:
    """One tokenizer for each Python worker, which keeps it from task to task."""
    return WordTokenizer(tokenizer_json, memory_words)


def tokenizer_definition(path: str) -> str:
    """Text of a tokenizer file; tasks receive it, so that they need not reach the file."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def id_checksums(lists: pa.ListArray) -> list[int]:
    """CRC-32 of each list's ids as little-endian unsigned 32-bit integers."""
    values = lists.values.to_numpy(zero_copy_only=False).astype(_IDS, copy=False)
    ends = lists.offsets.to_numpy()
    return [zlib.crc32(values[s:e]) for s, e in zip(ends[:-1], ends[1:])]
