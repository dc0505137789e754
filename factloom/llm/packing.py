"""Pack tokenized documents into training sequences of a fixed length with little padding.

Best-fit decreasing: documents longer than a sequence are first cut into full
windows, then the pieces that are left go, longest first, each into the open
sequence with the least room that still holds it. A segment tree over the room
that is left finds that sequence in a few steps.

Texts are tokenized once, in place; only a short row per piece is written and
shuffled. Pieces are packed in groups of a bounded size, so no task grows with
the table.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import read, saved, slices

SEQUENCE = 1024
GROUP = 8192  # pieces packed together
END = 0  # token id behind each document

#: How the tokenizer splits a text before it merges bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def token_encoder(path: str):
    """A function from a text to its ids in the byte-level BPE tokenizer file at ``path``.

    The ids are those of the ``tokenizers`` library. Texts without special
    tokens are encoded by tiktoken with the same vocabulary, four times as fast.
    """
    import tiktoken
    from tokenizers import Tokenizer

    exact = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    special = [x["content"] for x in content["added_tokens"]]
    # The file writes each byte as a printable character: itself where it is one, else the next free one from 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}
    ranks = {bytes(byte_of[c] for c in token): k for token, k in content["model"]["vocab"].items() if token not in special}
    fast = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(text: str) -> np.ndarray:
        if any(x in text for x in special):
            return np.array(exact.encode(text, add_special_tokens=False).ids, dtype=np.uint32)
        try:
            return fast.encode_to_numpy(text, disallowed_special=())
        except ValueError:  # its patterns give up on very long runs of white space
            return np.array(exact.encode(text, add_special_tokens=False).ids, dtype=np.uint32)

    return encode


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """For pieces in descending order of length: the bin of each, and the place in it where the piece starts."""
    size = 1 << capacity.bit_length()
    tree = [0] * (2 * size)  # leaf size + r counts open bins with r places left, the others sum their children
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    bins, places = np.zeros(len(lengths), dtype=np.int64), np.zeros(len(lengths), dtype=np.int64)
    used = 0

    def count(room: int, change: int) -> None:
        node = size + room
        while node:
            tree[node] += change
            node >>= 1

    for k, length in enumerate(lengths.tolist()):
        node = size + length
        if not tree[node]:  # up to the first larger neighbour that has bins, then down to its least room
            while node > 1 and (node & 1 or not tree[node + 1]):
                node >>= 1
            if node > 1:
                node += 1
                while node < size:
                    node = 2 * node + (not tree[2 * node])
        if node > 1:
            room = node - size
            chosen = open_bins[room].pop()
            count(room, -1)
        else:
            room, chosen = capacity, used
            used += 1
        bins[k], places[k] = chosen, capacity - room
        if room > length:
            open_bins[room - length].append(chosen)
            count(room - length, 1)
    return bins, places


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE, end: int = END) -> DataFrame:
    """Cut each document's ids (and ``end`` behind them) into full sequences and a rest: a row for each piece."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = token_encoder(tokenizer_path)
        for batch in slices(batches, "text"):
            rows: list[tuple] = []
            for k, text in enumerate(batch.column("text").to_pylist()):
                ids = np.append(encode(text or ""), np.uint32(end)).astype("<u4")
                rows += [
                    (k, at, len(part := ids[at : at + capacity]), zlib.crc32(part.tobytes()), len(ids))
                    for at in range(0, len(ids), capacity)
                ]
            doc, *rest = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(doc)), *(pa.array(x, pa.int64()) for x in rest)],
                names=["doc_id", "start", "length", "ids_crc32", "doc_tokens"],
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {id_type}, start long, length long, ids_crc32 long, doc_tokens long"
    )


def pack(spark: SparkSession, pieces: DataFrame, capacity: int = SEQUENCE, group: int = GROUP) -> DataFrame:
    """Give each piece (a row with a length up to ``capacity``) a sequence_id and an offset in that sequence.

    Pieces of one sequence follow each other without a gap from offset 0 on.
    The input is written once, so that a lost task packs the same rows again.
    """
    pieces = saved(spark, pieces.withColumn("_piece", F.monotonically_increasing_id()), "pieces")
    groups = -(-pieces.count() // group) or 1
    columns = [c for c in pieces.columns if c != "_piece"]
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema if f.name != "_piece")

    def fill(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "_piece"], ascending=[False, True])
        bins, places = best_fit(rows["length"].to_numpy(), capacity)
        return rows[columns].assign(sequence_id=(int(key[0]) << 32) + bins, offset=places)

    spread = F.pmod(F.xxhash64("_piece"), F.lit(groups))
    return pieces.groupBy(spread.alias("_group")).applyInPandas(fill, f"{fields}, sequence_id long, offset long")


def pack_documents(spark: SparkSession, docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE) -> DataFrame:
    """Pack ``docs`` (doc_id, text; other columns are not read) into sequences of ``capacity`` tokens.

    Returns a row per piece: doc_id, start (the document's ids before it),
    length, ids_crc32, doc_tokens, sequence_id and offset. Null and empty texts
    are the end token alone; equal texts and repeated rows are packed like any.
    """
    return pack(spark, token_pieces(docs, tokenizer_path, capacity), capacity)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents table with the 50k byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(spark, read(spark, data_dir, "documents"), path)
