"""SentencePiece encoding and decoding by a forward pass over shared word prefixes.

The model is a byte-pair model: its segmentation does not maximise a sum of
scores, but it has the property a Viterbi pass needs. The encoding of a prefix
ends in exactly one piece, and that piece follows from the encodings of shorter
prefixes: a piece may end a prefix if it and the last piece before it stay apart
when the two are merged on their own. The forward state of a prefix is therefore
its last piece. Distinct words, marked with the sign that stands for the space
before them, are sorted into a trie and walked depth first, so words with a
common beginning share its states.
"""

from __future__ import annotations

import functools
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.base import corpus_job, read_documents
from ledgerlake.llm.wordwise import WordEncoder, text_runs

SPACE = "▁"
_UNIT = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
#: Pairs of pieces a worker remembers; only speed depends on it.
REMEMBERED_PAIRS = 2_000_000


class PieceModel:
    """The pieces of a byte-pair SentencePiece model and its two directions."""

    def __init__(self, model: bytes) -> None:
        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        numbers = range(pieces.vocab_size())
        special = {i for i in numbers if pieces.is_control(i) or pieces.is_unknown(i) or pieces.is_unused(i)}
        octets = {i for i in numbers if pieces.is_byte(i)}
        self.ids = {pieces.id_to_piece(i): i for i in numbers if i not in special and i not in octets}
        self._scores = {p: pieces.get_score(i) for p, i in self.ids.items()}
        self._octets = [pieces.piece_to_id(f"<0x{i:02X}>") for i in range(256)]
        # The lengths of pieces by their last three characters, longest first.
        self._lengths: dict[str, list[int]] = {}
        for piece in sorted(self.ids, key=len, reverse=True):
            own = self._lengths.setdefault(piece[-3:], [])
            if len(piece) > 2 and len(piece) not in own:
                own.append(len(piece))
        if any(SPACE in p.lstrip(SPACE) for p in self.ids) or len(octets) != 256:
            raise ValueError("a model with byte fallback whose pieces stay within words is needed")
        self._texts = pa.array([b"" if i in special else bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if i in octets
                                else pieces.id_to_piece(i).replace(SPACE, " ").encode("utf-8") for i in numbers])
        self._apart: dict[tuple[str, str], bool] = {}

    def merge(self, word: str) -> list[str]:
        """Plain byte-pair merging: join the best-scored neighbours, leftmost first, until none is a piece."""
        parts = list(word)
        while len(parts) > 1:
            best = max((self._scores.get(a + b, -np.inf), -i) for i, (a, b) in
                       enumerate(zip(parts, parts[1:], strict=False)))
            if best[0] == -np.inf:
                break
            i = -best[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _stay_apart(self, left: str, right: str) -> bool:
        """Whether merging leaves the two pieces as they are; ``left`` is empty at the start of a word."""
        known = self._apart.get((left, right))
        if known is None:
            if len(self._apart) > REMEMBERED_PAIRS:
                self._apart.clear()
            known = self._apart[left, right] = self.merge(left + right) == ([left, right] if left else [right])
        return known

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """Ids of marked words, by one depth-first walk over their sorted prefixes."""
        found: dict[str, list[int]] = {"": []}
        lasts = [""]  # the last piece of each prefix of the current word
        before = ""
        for word in sorted(set(words)):
            shared = 0
            for a, b in zip(before, word, strict=False):
                if a != b:
                    break
                shared += 1
            del lasts[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                lasts.append(self._last_piece(word, end, lasts))
            ids, end = [], len(word)
            while end:
                piece = lasts[end]
                number = self.ids.get(piece)
                # A character without a piece becomes its UTF-8 bytes.
                ids.append([number] if number is not None else [self._octets[b] for b in piece.encode("utf-8")])
                end -= len(piece)
            found[word] = [i for part in reversed(ids) for i in part]
            before = word
        return [found[w] for w in words]

    def _last_piece(self, word: str, end: int, lasts: list[str]) -> str:
        lengths = self._lengths.get(word[max(0, end - 3):end], ())
        for length in (*lengths, 2):
            start = end - length
            if start >= 0 and (piece := word[start:end]) in self.ids and self._stay_apart(lasts[start], piece):
                return piece
        return word[end - 1]

    def decode_each(self, ids: np.ndarray, ends: np.ndarray) -> Iterator[memoryview]:
        """The UTF-8 texts of ``ids[ends[i]:ends[i + 1]]``, without the space that encoding puts before a text."""
        pieces = self._texts.take(pa.array(ids))
        places = np.append(0, np.cumsum(pc.binary_length(pieces).to_numpy(), dtype=np.int64))[ends].tolist()
        octets = memoryview(pieces.buffers()[2] or b"").cast("B")  # the taken texts, end to end
        for start, end in zip(places, places[1:], strict=False):
            yield octets[start + (octets[start:start + 1] == b" " and start < end):end]

    def decode(self, ids: list[int]) -> str:
        """The text of ids; bytes that form no character are replaced."""
        found = next(self.decode_each(np.array(ids, dtype=np.int64), np.array([0, len(ids)])))
        return str(found, "utf-8", "replace")


class PieceEncoder(WordEncoder):
    """Encodes whole texts with a ``PieceModel``, remembering words between batches."""

    def __init__(self, model: bytes) -> None:
        self.model = PieceModel(model)
        self._forget()

    def _encode_words(self, words: list[str]) -> list[list[int]]:
        # The first word of a text has no space before it, but the model puts one there.
        return self.model.encode_words([w and SPACE + w.removeprefix(" ") for w in words])

    def _encode_texts(self, texts: list[str]) -> list[list[int]]:
        units = [_UNIT.findall(t and SPACE + t.replace(" ", SPACE)) for t in texts]
        flat = iter(self.model.encode_words([u for own in units for u in own]))
        return [[i for _ in own for i in next(flat)] for own in units]


@functools.lru_cache(maxsize=2)
def piece_encoder(model: bytes) -> PieceEncoder:
    """The encoder of this process for one model, kept between tasks."""
    return PieceEncoder(model)


def encode_documents(docs: DataFrame, model_path: str, *, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """``(doc_id, ids, text_crc32)`` per document; a null or empty text has no ids, other columns are not read.

    ``text_crc32`` is the checksum of the text that the ids decode to. Decoding
    happens where the ids are made, so texts pass one Python worker and not two.
    ``model_path`` is read on the driver.
    """
    with open(model_path, "rb") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())

    def encode(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(model.value)
        for batch in source:
            for run in text_runs(batch.column(1)):
                ids, ends = encoder.encode(batch.column(1)[run])
                lists = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids.astype(np.int32)))
                checks = pa.array([zlib.crc32(t) for t in encoder.model.decode_each(ids, ends)], pa.int64())
                yield pa.RecordBatch.from_arrays([batch.column(0)[run], lists, checks],
                                                 names=["doc_id", "ids", "text_crc32"])

    rows = docs.select(F.col(id_col).cast("long"), text_col)
    return rows.mapInArrow(encode, "doc_id long, ids array<int>, text_crc32 long")


def decoded_text(encoded: DataFrame, model_path: str, ids_col: str = "ids") -> Column:
    """The texts of a column of id lists; null or empty lists give an empty text."""
    with open(model_path, "rb") as f:
        model = encoded.sparkSession.sparkContext.broadcast(f.read())

    @F.pandas_udf("string")
    def decode(lists: pd.Series) -> pd.Series:
        pieces = piece_encoder(model.value).model
        return pd.Series([pieces.decode([] if ids is None else ids.tolist()) for ids in lists])

    return decode(encoded[ids_col])


@corpus_job
def encoded_documents_job(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The SentencePiece ids of every document, with a checksum of the text they decode to."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = encode_documents(read_documents(spark, tables_dir), path)
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", "text_crc32")
