"""Byte-level BPE token ids of whole texts, by the ``tokenizers`` library.

Byte-level BPE never merges across a single space or line break between two visible
characters, nor from a letter or digit to a closing sign after it.  A text's ids are
therefore the ids of the words cut there, one after the other.  Most words of a corpus
repeat; each task encodes a word once and looks it up afterwards.
"""

from __future__ import annotations

import gc
import os
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import chain, compress

import numpy as np

TOKENIZER_FILE = "byte_bpe_50k.json"
KNOWN_WORDS = 600_000
KNOWN_CHARACTERS = 16_000_000

CUT = "\0"
TEXTS_AT_ONCE = 500
CHARACTERS_AT_ONCE = 2_000_000
WORDS_JOINED = 64

_OTHER_SPACE = re.compile(r"[^\S \n]")
_SINGLE_SPACE = re.compile(r" (?<=\S )(?=\S)")
_SINGLE_BREAK = re.compile(r"\n(?<=\S\n)(?=\S)")
_CLOSING_SIGN = re.compile(r"[.,;:!?*](?<=[^\W_].)")


def tokenizer_path(folder: str | None = None) -> str:
    """The vocabulary file inside ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


class Words(dict):
    """Numbers words in the order in which they are first asked for, and lists the new ones."""

    def __init__(self, words: Sequence[str] = ()):
        super().__init__(zip(words, range(len(words))))
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        self.new.append(word)
        number = self[word] = len(self)
        return number


def byte_letters() -> dict[int, str]:
    """The printable character by which byte-level BPE names each byte."""
    named = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in named]
    return {b: chr(b) for b in named} | {b: chr(256 + n) for n, b in enumerate(others)}


BYTE_LETTERS = byte_letters()


def split_words(text: str) -> list[str]:
    """``text`` cut where no token can reach across; the pieces joined give it back."""
    if CUT in text:
        return [text]
    text = _CLOSING_SIGN.sub(CUT + r"\g<0>", text)
    if any(pair in text for pair in ("  ", " \n", "\n ", "\n\n")) or _OTHER_SPACE.search(text):
        text = _SINGLE_BREAK.sub("\n" + CUT, _SINGLE_SPACE.sub(CUT + " ", text))
    else:
        text = text.replace(" ", CUT + " ").replace("\n", "\n" + CUT)
    return text.split(CUT)


class WordEncoder:
    """Encodes texts word by word and remembers a bounded number of words."""

    def __init__(self, path: str, known_words: int = KNOWN_WORDS):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        # Letters after a space are never split before the merges, which can then be applied directly.
        self.merges = Tokenizer(self.tokenizer.model)
        names = self.tokenizer.get_vocab()
        self.starts_word = np.zeros(max(names.values()) + 1, bool)
        self.starts_word[[i for name, i in names.items() if name[0] == BYTE_LETTERS[32]]] = True
        self.known_words = known_words
        self.known, self.characters = Words(), 0
        self.ids = np.zeros(0, np.uint32)
        self.starts, self.sizes, self.uses = (np.zeros(0, np.int64) for _ in range(3))

    def forget(self) -> None:
        """Keep the words that came more than once, or none if those are most of them."""
        often = np.flatnonzero(self.uses > 1)
        often = often if len(often) < self.known_words // 2 and self.characters < KNOWN_CHARACTERS else often[:0]
        words = list(self.known)
        self.known = Words([words[i] for i in often])
        self.ids, self.sizes = self.ids_of(often)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.uses, self.characters = np.zeros(len(often), np.int64), sum(map(len, self.known))

    def learn(self, words: list[str]) -> None:
        """Append the ids of ``words`` to those of the known ones."""
        plain = np.fromiter((w[:1] == " " and w[1:].isalpha() for w in words), bool, len(words))
        letters = list(compress(words, plain))
        # No token holds a space after a letter, so many words go through the merges as one.
        joined = ["".join(letters[n:n + WORDS_JOINED]).encode().decode("latin-1").translate(BYTE_LETTERS)
                  for n in range(0, len(letters), WORDS_JOINED)]
        found = [e.ids for e in self.merges.encode_batch_fast(joined, add_special_tokens=False)]
        rest = [e.ids for e in self.tokenizer.encode_batch_fast(list(compress(words, ~plain)), add_special_tokens=False)]
        ids = np.fromiter(chain.from_iterable(found), np.uint32)
        firsts = np.flatnonzero(self.starts_word[ids])
        sizes = np.zeros(len(words), np.int64)
        sizes[plain] = np.diff(firsts, append=len(ids))
        sizes[~plain] = list(map(len, rest))
        starts = np.zeros(len(words), np.int64)
        starts[plain] = len(self.ids) + firsts
        starts[~plain] = len(self.ids) + len(ids) + np.cumsum(sizes[~plain]) - sizes[~plain]
        self.ids = np.concatenate([self.ids, ids, np.fromiter(chain.from_iterable(rest), np.uint32)])
        self.starts, self.sizes = np.concatenate([self.starts, starts]), np.concatenate([self.sizes, sizes])
        self.uses = np.concatenate([self.uses, np.zeros(len(words), np.int64)])
        self.characters += sum(map(len, words))

    def ids_of(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the known words with numbers ``at``, one after the other, and how many each has."""
        sizes = self.sizes[at]
        done = np.cumsum(sizes) - sizes
        return self.ids[np.repeat(self.starts[at] - done, sizes) + np.arange(sizes.sum())], sizes

    def encode(self, texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` one after the other, and the number of ids of each text."""
        if len(self.known) > self.known_words or self.characters > KNOWN_CHARACTERS:
            self.forget()
        words: list[str] = []
        ends = []
        for text in texts:
            if text:
                words += split_words(text)
            ends.append(len(words))
        at = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
        if self.known.new:
            self.learn(self.known.new)
            self.known.new = []
        self.uses += np.bincount(at, minlength=len(self.uses))
        ids, sizes = self.ids_of(at)
        done = np.concatenate([[0], np.cumsum(sizes)])
        return ids, np.diff(done[ends], prepend=0)


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """One encoder for each vocabulary and Python worker."""
    return WordEncoder(path)


def runs(texts: Sequence[str | None], most_texts: int = TEXTS_AT_ONCE,
         most_characters: int = CHARACTERS_AT_ONCE) -> Iterator[slice]:
    """Slices of ``texts`` within both limits, but for a single text that is longer."""
    first, characters = 0, 0
    for n, text in enumerate(texts):
        size = len(text or "")
        if n > first and (n - first == most_texts or characters + size > most_characters):
            yield slice(first, n)
            first, characters = n, 0
        characters += size
    if len(texts):
        yield slice(first, len(texts))


def encode_runs(path: str, texts: Sequence[str | None], end_id: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first, ids, sizes) for runs of texts: all ids, with ``end_id`` after each text, and how many each has."""
    encoder = word_encoder(path)
    for run in runs(texts):
        gc.disable()  # a collection would walk through all known words, and nothing here is cyclic
        try:
            ids, sizes = encoder.encode(texts[run])
        finally:
            gc.enable()
        yield run.start, np.insert(ids, np.cumsum(sizes), end_id).astype("<u4"), sizes + 1


def encode_with_end(path: str, texts: Sequence[str | None], end_id: int) -> Iterator[tuple[int, np.ndarray]]:
    """(position, ids) of each text, with ``end_id`` after it."""
    for first, ids, sizes in encode_runs(path, texts, end_id):
        yield from enumerate(np.split(ids, np.cumsum(sizes)[:-1]), first)
