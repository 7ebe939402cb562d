"""Packing of tokenised documents into training sequences of a fixed length."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from esgcredit.llm.bytewords import CHUNK, SPACE, Texts, text_slices, word_hashes
from esgcredit.llm.store import stored, table, tokenizer_file

LENGTH = 4096
OPEN_WINDOWS = 16
#: Unfinished windows that one task merges; the rest of each such task is merged again in the next round.
MERGE = 1024
KNOWN_WORDS = 1 << 21
KNOWN_IDS = 8

#: Kinds of bytes: white space 0, ASCII letters 1, ASCII punctuation but the apostrophe 2, all others 3.
_KIND = np.full(256, 3, np.uint8)
_KIND[[*b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"]] = 1
_KIND[[*b"!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"]] = 2
_KIND[SPACE] = 0

_TYPES = {"start": pa.int64(), "length": pa.int64(), "tokens": pa.binary(), "doc_tokens": pa.int64(),
          "sequence_id": pa.int64(), "offset": pa.int64(), "finished": pa.bool_()}


class WordTokens:
    """Token ids of whole texts from a tokenizers file whose tokens never span white space.

    The vocabulary must also part plain letters from ASCII punctuation other
    than the apostrophe, so that a run of either has the same ids in any text.
    The ids of runs are kept in a table of fixed size, where a newer run takes
    the place of an older one; other runs go through the tokenizer.  Texts that
    hold one of the vocabulary's special strings go through it whole.
    """

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [token.content.encode() for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.keys = np.zeros(KNOWN_WORDS, np.uint64)
        self.sizes = np.zeros(KNOWN_WORDS, np.uint8)
        self.ids = np.zeros((KNOWN_WORDS, KNOWN_IDS), np.uint32)

    def encode(self, texts: Texts) -> Iterator[np.ndarray]:
        """Ids of each text, without added special tokens."""
        raw = texts.data.tobytes() if len(texts.bounds) > 2 or len(texts.data) <= CHUNK else b""
        if len(texts.bounds) == 2 and (len(texts.data) > CHUNK or any(x in raw for x in self.special)):
            yield self._long(texts.data)
        elif any(x in raw for x in self.special):
            for a, b in zip(texts.bounds[:-1], texts.bounds[1:]):
                yield from self.encode(Texts(texts.data[a:b], np.array([0, b - a]), 0))
        else:
            yield from self._runs(texts)

    def _long(self, data: np.ndarray) -> np.ndarray:
        """Ids of one text that is long or holds special strings."""
        text = data.tobytes()
        if any(x in text for x in self.special):
            return np.array(self.tokenizer.encode(text.decode(), add_special_tokens=False).ids, np.uint32)
        parts, start = [], 0
        while start < len(text):
            cut = text.find(b" ", start + CHUNK // 2)
            stop = cut if cut >= 0 else len(text)
            parts += self._runs(Texts(data[start:stop], np.array([0, stop - start]), 0))
            start = stop
        return np.concatenate(parts)

    def _runs(self, texts: Texts) -> list[np.ndarray]:
        kind = _KIND[texts.data]
        edge = np.ones(len(kind) + 1, bool)
        edge[1:-1] = (kind[1:] * kind[:-1] == 2) | ((kind[1:] == 0) != (kind[:-1] == 0))
        edge[texts.bounds] = True
        edges = np.flatnonzero(edge)
        word = kind[edges[:-1]] > 0
        starts, ends = edges[:-1][word], edges[1:][word]
        keys = word_hashes(texts.data, starts, ends)
        slots = (keys % np.uint64(KNOWN_WORDS)).astype(np.int64)
        known = self.keys[slots] == keys
        new, first, which = np.unique(keys[~known], return_index=True, return_inverse=True)
        sizes, source = self.sizes[slots].astype(np.int64), slots * KNOWN_IDS
        pool = self.ids.ravel()
        fresh = np.zeros(0, np.uint32)
        if len(new):
            at = np.flatnonzero(~known)[first]
            found = self.tokenizer.encode([texts.data[a:b].tobytes().decode() for a, b in zip(starts[at], ends[at])],
                                          is_pretokenized=True, add_special_tokens=False)
            fresh = np.array(found.ids, np.uint32)
            counts = np.bincount(np.array(found.word_ids, np.int64), minlength=len(new))
            begins = np.cumsum(counts) - counts
            sizes[~known], source[~known] = counts[which], begins[which]
        total = np.concatenate([[0], np.cumsum(sizes)])
        take = np.repeat(source - total[:-1], sizes) + np.arange(total[-1])
        old = np.repeat(known, sizes)
        out = np.empty(total[-1], np.uint32)
        out[old], out[~old] = pool[take[old]], fresh[take[~old]]
        if len(new):
            short = np.flatnonzero(counts <= KNOWN_IDS)
            place = slots[at[short]]
            rows = np.zeros((len(short), KNOWN_IDS), np.uint32)
            held = np.arange(KNOWN_IDS) < counts[short, None]
            rows[held] = fresh[(begins[short, None] + np.arange(KNOWN_IDS))[held]]
            self.keys[place], self.sizes[place], self.ids[place] = new[short], counts[short], rows
        cuts = total[np.searchsorted(starts, texts.bounds)]
        return [out[a:b] for a, b in zip(cuts[:-1], cuts[1:])]


class Packer:
    """Places pieces into a fixed number of open windows.

    A piece goes where it leaves the least room.  If it fits nowhere, the fullest
    window is topped up with the front of the piece and emitted, so that only
    windows still open at the end are short.
    """

    def __init__(self, length: int, windows: int, first_id: int):
        self.length, self.windows, self.next_id = length, windows, first_id
        self.open: list[tuple[int, list[tuple]]] = []

    def add(self, doc, start: int, ids: np.ndarray, doc_tokens: int) -> Iterator[tuple]:
        """Place a piece; yields the rows of the windows that it completes."""
        while len(ids) >= self.length:
            yield from self._rows([(doc, start, ids[:self.length], doc_tokens)], True)
            start, ids = start + self.length, ids[self.length:]
        if not len(ids):
            return
        fits = [(used, k) for k, (used, _) in enumerate(self.open) if used + len(ids) <= self.length]
        if fits:
            used, pieces = self.open.pop(max(fits)[1])
        elif len(self.open) < self.windows:
            used, pieces = 0, []
        else:
            used, pieces = self.open.pop(max(range(len(self.open)), key=lambda k: self.open[k][0]))
            room = self.length - used
            yield from self._rows([*pieces, (doc, start, ids[:room], doc_tokens)], True)
            start, ids, used, pieces = start + room, ids[room:], 0, []
        pieces.append((doc, start, ids, doc_tokens))
        if used + len(ids) == self.length:
            yield from self._rows(pieces, True)
        else:
            self.open.append((used + len(ids), pieces))

    def close(self) -> Iterator[tuple]:
        """Join the open windows into full ones and at most one that is marked as unfinished."""
        left, self.open, self.windows = self.open, [], 1
        for _, pieces in left:
            for piece in pieces:
                yield from self.add(*piece)
        for _, pieces in self.open:
            yield from self._rows(pieces, False)

    def _rows(self, pieces: list[tuple], finished: bool) -> Iterator[tuple]:
        offset = 0
        for doc, start, ids, doc_tokens in pieces:
            yield doc, start, len(ids), ids.astype("<u4").tobytes(), doc_tokens, self.next_id, offset, finished
            offset += len(ids)
        self.next_id += 1


def pack_documents(docs: DataFrame, vocabulary: str, end_id: int, length: int = LENGTH, windows: int = OPEN_WINDOWS,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut and combine documents into sequences of ``length`` tokens.

    Each document is its token ids followed by ``end_id``; a null or empty text
    is that id alone, and rows that repeat are packed each time.  Returns one row
    per piece: the id (may be null), ``start`` (tokens of the document before the
    piece), ``length``, ``tokens`` (little-endian unsigned 32-bit ids),
    ``doc_tokens``, ``sequence_id`` and ``offset`` (place in the sequence).  All
    sequences are full but one.  Other columns are ignored.

    Every partition packs what it reads, with a bounded number of open windows,
    and leaves at most one unfinished; these are merged in rounds.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    schema = (f"id {kind}, start long, length long, tokens binary, doc_tokens long, sequence_id long, offset long, "
              "finished boolean")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(vocabulary)
        packer = Packer(length, windows, TaskContext.get().partitionId() << 40)
        end = np.array([end_id], np.uint32)
        like = None
        for batch in batches:
            like = batch["id"].type
            docs_in = batch["id"].to_pylist()
            for texts in text_slices(batch["text"]):
                rows = []
                for doc, ids in zip(docs_in[texts.first:], encoder.encode(texts)):
                    rows += packer.add(doc, 0, np.concatenate([ids, end]), len(ids) + 1)
                yield _batch(rows, like)
        if like is not None:
            yield _batch(list(packer.close()), like)

    packed = stored(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(pack, schema), "packed")
    done, left, turn = packed.where("finished"), packed.where("not finished"), 1
    while (count := left.select("sequence_id").distinct().count()) > 1:
        merged = stored(_merge(left, -(-count // MERGE), length, turn, schema), "merged")
        done, left, turn = done.union(merged.where("finished")), merged.where("not finished"), turn + 1
    return done.union(left).drop("finished").withColumnRenamed("id", id_col)


def _merge(left: DataFrame, groups: int, length: int, turn: int, schema: str) -> DataFrame:
    """Join unfinished windows within each of so many groups."""
    def merge(key: tuple, rows: pa.Table) -> pa.Table:
        packer = Packer(length, 1, (turn << 56) + (key[0].as_py() << 24))
        rows, out = rows.sort_by([("sequence_id", "ascending"), ("offset", "ascending")]), []
        for row in rows.select(["id", "start", "tokens", "doc_tokens"]).to_pylist():
            out += packer.add(row["id"], row["start"], np.frombuffer(row["tokens"], "<u4"), row["doc_tokens"])
        return pa.Table.from_batches([_batch([*out, *packer.close()], rows["id"].type)])

    dealt = left.withColumn("group", F.pmod(F.xxhash64("sequence_id"), F.lit(groups)))
    return dealt.groupBy("group").applyInArrow(merge, schema)


def _batch(rows: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * (len(_TYPES) + 1)
    types = {"id": id_type, **_TYPES}
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types.values())], list(types))


_encoders: dict[str, WordTokens] = {}


def _encoder(vocabulary: str) -> WordTokens:
    """The process's encoder, so that later tasks find common words already encoded."""
    if vocabulary not in _encoders:
        _encoders[vocabulary] = WordTokens(vocabulary)
    return _encoders[vocabulary]


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 4,096 tokens, with a checksum of each piece's ids."""
    packed = pack_documents(table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"), end_id=2)
    return packed.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
