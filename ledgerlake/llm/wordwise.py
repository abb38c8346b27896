"""Encode whole texts with a public tokenizer, each distinct word once.

The tokenizers used here never join characters across a single space, so the
ids of a text are the ids of its words, each with the space before it, one
after the other. Most words of a corpus repeat; a worker process therefore
remembers the ids of the words it has met and hands only new ones to the
tokenizer. Texts in which a space touches other white space are encoded whole,
because there the split would matter.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Words a worker remembers; of more, those not met lately go. Only speed depends on it.
REMEMBERED_WORDS = 300_000
#: Characters of text encoded at a time (one longer text is encoded alone).
CHARS_AT_ONCE = 1 << 20

#: Stands between words that are encoded together, and how many those are.
DIVIDER = "~"
WORDS_TOGETHER = 200

_WHITE = r"\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}"
#: Includes U+2581, by which some tokenizers write a space.
_UNEVEN_SPACES = f" [{_WHITE}]|[{_WHITE}] |\u2581"


def _flattened(found: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """Lists of ids as one array, and where each of them ends in it."""
    ends = np.append(0, np.cumsum(np.fromiter(map(len, found), dtype=np.int64, count=len(found))))
    return np.fromiter(chain.from_iterable(found), dtype=np.uint32, count=ends[-1]), ends


class WordMemory:
    """Words by number, with the ids of all of them in one flat array."""

    def __init__(self) -> None:
        self.numbers: dict[str, int] = {}
        self._ids = np.empty(0, dtype=np.uint32)
        self._ends = np.zeros(1, dtype=np.int64)

    def add(self, words: list[str], ids: np.ndarray, ends: np.ndarray) -> None:
        """Learn new words; word ``i`` has ``ids[ends[i]:ends[i + 1]]``."""
        count = len(self.numbers)
        self.numbers.update(zip(words, range(count, count + len(words)), strict=True))
        self._ids = np.concatenate([self._ids, ids])
        self._ends = np.concatenate([self._ends, self._ends[-1] + ends[1:]])

    def ids_of(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the numbered words one after the other, and where each word's ids end."""
        starts = self._ends[numbers]
        lengths = self._ends[numbers + 1] - starts
        ends = np.concatenate([[0], np.cumsum(lengths)])
        return self._ids[np.repeat(starts - ends[:-1], lengths) + np.arange(ends[-1])], ends


class WordEncoder:
    """Encodes arrays of texts into one flat array of ids with the end of each text."""

    #: The id of a divider, if the tokenizer has one for it.
    _divider: int | None = None

    def __init__(self, tokenizer_json: bytes) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer_json.decode("utf-8"))
        # Names of special tokens inside a document are ordinary text.
        self._tokenizer.encode_special_tokens = True
        divider = self._encode_texts([f" {DIVIDER}"])[0]
        self._divider = divider[0] if len(divider) == 1 else None
        self._forget()

    def _forget(self) -> None:
        self._recent, self._older = WordMemory(), WordMemory()

    def rest(self) -> None:
        """Give back the room of words not met lately and of finished batches."""
        self._older = WordMemory()
        pa.default_memory_pool().release_unused()

    def _encode_texts(self, texts: list[str]) -> list[list[int]]:
        """Ids of whole texts."""
        return [e.ids for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_words(self, words: list[str]) -> list[list[int]]:
        """Ids of words, each with the space before it unless it opens its text."""
        return self._encode_texts(words)

    def _learn(self, words: list[str]) -> None:
        """Encode new words and remember them.

        Most are encoded many at a time, which saves the tokenizer a third of its work;
        the divider's id then tells where a word ends.
        """
        if self._divider is not None:
            plain = [w for w in words if w[:1] == " " and len(w) > 1 and DIVIDER not in w and not w[-1].isspace()]
            runs = [f" {DIVIDER}".join([*plain[i:i + WORDS_TOGETHER], ""]) for i in range(0, len(plain), WORDS_TOGETHER)]
            ids, _ = _flattened(self._encode_texts(runs))
            ends = np.flatnonzero(ids == self._divider)
            if len(ends) == len(plain):
                self._recent.add(plain, ids[ids != self._divider], np.append(0, ends - np.arange(len(ends))))
                words = [w for w in words if w not in self._recent.numbers]
        self._recent.add(words, *_flattened(self._encode_words(words)))

    def _numbers_of(self, words: list[str]) -> np.ndarray:
        """The number of each word in the recent memory, new words being encoded first.

        Once half the room is taken, the recent words become the older ones. Those
        met again move over, so that frequent words are never encoded twice.
        """
        if len(self._recent.numbers) > REMEMBERED_WORDS // 2:
            self._recent, self._older = WordMemory(), self._recent
        known, older = self._recent.numbers, self._older.numbers
        missing = [w for w in words if w not in known]
        again = [w for w in missing if w in older] if older else []
        if again:
            places = np.fromiter(map(older.__getitem__, again), dtype=np.int64, count=len(again))
            self._recent.add(again, *self._older.ids_of(places))
            missing = [w for w in missing if w not in older]
        if missing:
            self._learn(missing)
        return np.fromiter(map(known.__getitem__, words), dtype=np.int64, count=len(words))

    def _encode_even(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        pieces = pc.split_pattern(texts, " ")
        ends = pieces.offsets.to_numpy().astype(np.int64)
        words = pieces.flatten()
        coded = words.dictionary_encode()
        first = words.take(pa.array(ends[:-1])).dictionary_encode()
        # Two key sets: words with the space before them, and first words without one.
        distinct = [" " + w for w in coded.dictionary.to_numpy(zero_copy_only=False)] \
            + first.dictionary.to_numpy(zero_copy_only=False).tolist()
        which = coded.indices.to_numpy().astype(np.int64)
        which[ends[:-1]] = len(coded.dictionary) + first.indices.to_numpy()
        # Duplicates between the two key sets (a first word that starts with a space) cannot
        # occur: such texts are uneven.
        numbers = self._numbers_of(distinct)[which]
        ids, upto = self._recent.ids_of(numbers)
        return ids, upto[ends]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """``(ids, ends)``: text ``i`` has ``ids[ends[i]:ends[i + 1]]``; a null text has none."""
        texts = texts.fill_null("")
        uneven = pc.match_substring_regex(texts, _UNEVEN_SPACES).to_numpy(zero_copy_only=False)
        uneven |= pc.starts_with(texts, " ").to_numpy(zero_copy_only=False)
        even = pc.if_else(pa.array(uneven), "", texts)
        ids, ends = self._encode_even(even)
        if not uneven.any():
            return ids, ends
        rows = np.flatnonzero(uneven)
        whole = dict(zip(rows.tolist(), self._encode_texts(texts.take(pa.array(rows)).to_pylist()),
                         strict=True))
        parts = [np.array(whole[i], dtype=np.uint32) if i in whole else ids[ends[i]:ends[i + 1]]
                 for i in range(len(texts))]
        lengths = np.fromiter(map(len, parts), dtype=np.int64, count=len(parts))
        return np.concatenate(parts), np.concatenate([[0], np.cumsum(lengths)])


@functools.lru_cache(maxsize=2)
def word_encoder(tokenizer_json: bytes) -> WordEncoder:
    """The encoder of this process for one tokenizer, kept between tasks."""
    return WordEncoder(tokenizer_json)


def text_runs(texts: pa.Array) -> Iterator[slice]:
    """Cut an array of texts into consecutive runs of about ``CHARS_AT_ONCE`` bytes."""
    sizes = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64))
    start = 0
    while start < len(texts):
        done = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, done + CHARS_AT_ONCE, side="right")))
        yield slice(start, end)
        start = end


def encoded_documents(source: Iterator[pa.RecordBatch], tokenizer_json: bytes,
                      end_id: int) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """``(doc_ids, ids, ends)`` for runs of ``(doc_id, text)`` rows, ``end_id`` closing each document."""
    encoder = word_encoder(tokenizer_json)
    for batch in source:
        if not batch.num_rows:
            continue
        doc_ids = batch.column(0).cast(pa.int64())
        for run in text_runs(batch.column(1)):
            ids, ends = encoder.encode(batch.column(1)[run])
            yield doc_ids[run], np.insert(ids, ends[1:], end_id), ends + np.arange(len(ends))
    # The worker process lives on and may serve other stages next.
    encoder.rest()
