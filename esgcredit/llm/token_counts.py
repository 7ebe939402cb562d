"""Token counts of whole texts, without keeping the tokens."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from esgcredit.llm.store import table, tokenizer_file

BATCH_BYTES = 1 << 20
PIECE_CHARS = 1 << 15

#: A single space between two letters of plain words: no token of either kind of vocabulary reaches across it.
_BOUNDARY = re.compile(r"(?<=[a-zA-Z]) (?=[a-zA-Z])")


def token_count(text: Column, vocabulary: str, batch_bytes: int = BATCH_BYTES, piece_chars: int = PIECE_CHARS) -> Column:
    """Number of tokens of each text; null and empty texts have none.

    ``vocabulary`` is the path of a SentencePiece model (``.model``) or of a
    tokenizers file (``.json``) that every executor can read.  No begin, end or
    other special tokens are added, and nothing is truncated.  Texts are encoded
    in batches of about ``batch_bytes``; a text of more than ``piece_chars``
    characters is cut at single spaces between letters, where encoding the parts
    gives the same tokens as encoding the whole.
    """
    def count(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lengths, keep_space = _encoder(vocabulary)
        for column in columns:
            totals = [0] * len(column)
            for rows, pieces in _batches(column, batch_bytes, piece_chars, keep_space):
                for row, length in zip(rows, lengths(pieces)):
                    totals[row] += length
            yield pa.array(totals, pa.int64())

    return arrow_udf(count, "long")(text)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 4,096 tokens."""
    docs = table(spark, data_dir, "documents")
    counted = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                          token_count(F.col("text"), tokenizer_file("piece_bpe_32k.model")).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > 4096)


def _encoder(vocabulary: str) -> tuple[Callable[[list[str]], list[int]], bool]:
    """A function from texts to token counts, and whether a part keeps the space before it.

    SentencePiece itself puts a space before each text, tokenizers don't.
    """
    if vocabulary.endswith(".model"):
        from sentencepiece import SentencePieceProcessor
        model = SentencePieceProcessor(model_file=vocabulary)
        return lambda texts: [len(ids) for ids in model.encode(texts, num_threads=1)], False
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [len(found) for found in tokenizer.encode_batch_fast(texts, add_special_tokens=False)], True


def _pieces(text: str, size: int, keep_space: bool) -> Iterator[str]:
    start = 0
    while len(text) - start > size and (cut := _BOUNDARY.search(text, start + size)):
        yield text[start:cut.start()]
        start = cut.start() if keep_space else cut.end()
    yield text[start:]


def _batches(column: pa.Array, batch_bytes: int, piece_chars: int, keep_space: bool) -> Iterator[tuple[list[int], list[str]]]:
    """Rows and pieces of about ``batch_bytes`` each; a null row has no piece."""
    rows, pieces, size = [], [], 0
    for row, text in enumerate(column):
        if not (text := text.as_py()):
            continue
        for piece in _pieces(text, piece_chars, keep_space):
            rows.append(row)
            pieces.append(piece)
            size += len(piece) if piece.isascii() else len(piece.encode())
            if size >= batch_bytes:
                yield rows, pieces
                rows, pieces, size = [], [], 0
    if rows:
        yield rows, pieces
