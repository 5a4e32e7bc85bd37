"""Token counts of whole texts under a SentencePiece model.

Texts are encoded in batches of about equal bytes inside an Arrow function that returns
lengths only. A long text is split where no vocabulary piece could span the cut, so the
parts' counts add up to the whole text's count.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netledger.llm.utf8 import byte_batches

BATCH_CHARS = 1 << 20
PART_CHARS = 1 << 15
LINE_BREAK = "\n"


def safe_parts(text: str, size: int = PART_CHARS) -> list[tuple[str, int]]:
    """Cut a text into parts of about ``size`` characters, with the tokens each part adds.

    A cut needs a character that is neither white space nor the vocabulary's word mark,
    then a space or line break, then another such character. The encoder puts a word mark
    in front of whatever it is given: it stands for the space the cut removes, and before a
    line break it is one token too many. A text without such a place stays whole.
    """
    parts, start, extra = [], 0, 0
    at = size
    while at < len(text) - 1:
        if text[at] in " \n" and not (text[at - 1].isspace() or text[at + 1].isspace()
                                      or "▁" in text[at - 1:at + 2]):
            parts.append((text[start:at], extra))
            start, extra = (at, 1) if text[at] == LINE_BREAK else (at + 1, 0)
            at += size
        else:
            at += 1
    parts.append((text[start:], extra))
    return parts


def token_counter(model: bytes) -> Callable[[Column], Column]:
    """A function from a text column to its number of tokens (long); null texts have none."""

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = sentencepiece.SentencePieceProcessor(model_proto=model)
        for column in batches:
            counts = [0] * len(column)
            sizes = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
            for first, last in byte_batches(sizes, BATCH_CHARS):
                rows, parts, extras = [], [], []
                for row in range(first, last):
                    for part, extra in safe_parts(column[row].as_py() or ""):
                        rows.append(row)
                        parts.append(part)
                        extras.append(extra)
                for low in range(0, len(parts), BATCH_CHARS // PART_CHARS):
                    some = slice(low, low + BATCH_CHARS // PART_CHARS)
                    for row, ids, extra in zip(rows[some], encoder.encode(parts[some], num_threads=1),
                                               extras[some], strict=True):
                        counts[row] += len(ids) - extra
            yield pa.array(counts, pa.int64())

    return count


def count_tokens(docs: DataFrame, model_path: str, limit: int = 4096) -> DataFrame:
    """Add ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` to every row of ``docs``.

    The model file is read once where the job starts and travels with it. Null and empty
    texts have 0 bytes and 0 tokens; columns of ``docs`` with these names are replaced.
    """
    with open(os.fspath(model_path), "rb") as file:
        count = token_counter(file.read())
    return (docs.withColumn("n_tokens", count("text"))
            .withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"))
            .withColumn("over_limit", F.col("n_tokens") > limit))
