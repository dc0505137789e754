import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from factloom.llm import packing

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
TEXTS = ["Hello world", None, "", "a", "a", "naïve café\n\n  x  ", "it's <|endoftext|> here", "\x00\x7f", "word " * 5000, "日本語 🙂", "!" * 3000]


def test_ids_equal_the_tokenizer():
    exact, encode = Tokenizer.from_file(PATH), packing.token_encoder(PATH)
    for text in TEXTS:
        assert encode(text or "").tolist() == exact.encode(text or "", add_special_tokens=False).ids


def test_very_long_white_space():
    exact, encode = Tokenizer.from_file(PATH), packing.token_encoder(PATH)
    for text in ["a" + " " * 1_000_000 + "b", "\n" * 1_000_000]:
        assert encode(text).tolist() == exact.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("seed", range(5))
def test_best_fit_equals_a_plain_search(seed):
    random.seed(seed)
    lengths = np.array(sorted((random.randint(1, 100) for _ in range(400)), reverse=True))
    bins, places = packing.best_fit(lengths, 100)
    room = []
    for length, chosen, place in zip(lengths, bins, places):
        fits = [r for r in room if r >= length]
        if chosen == len(room):
            assert not fits
            room.append(100)
        else:
            assert room[chosen] == min(fits)
        assert place == 100 - room[chosen]
        room[chosen] -= length


def test_packed_pieces_restore_every_document(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").selectExpr("*", "1 as length", "2 as _piece")
    rows = packing.pack_documents(spark, docs, PATH, 64).toPandas()
    encode = packing.token_encoder(PATH)
    for doc_id, text in enumerate(TEXTS):
        ids = [*encode(text or "").tolist(), 0]
        own = rows[rows.doc_id == doc_id].sort_values("start")
        assert own.start.tolist() == [0, *own.length.cumsum().tolist()[:-1]] and own.length.sum() == len(ids)
        for r in own.itertuples():
            part = np.array(ids[r.start : r.start + r.length], dtype="<u4")
            assert r.ids_crc32 == zlib.crc32(part.tobytes()) and r.doc_tokens == len(ids)
    for _, own in rows.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == [0, *own.length.cumsum().tolist()[:-1]] and own.length.sum() <= 64


def test_little_padding(spark):
    random.seed(1)
    rows = [(k, random.randint(1, 1024)) for k in range(5000)]
    packed = packing.pack(spark, spark.createDataFrame(rows, "id long, length long")).toPandas()
    fewest = max(packed.length.sum() / 1024, (packed.length > 512).sum())  # no packing needs fewer sequences
    assert packed.sequence_id.nunique() <= 1.02 * fewest


def test_no_documents(spark):
    assert packing.pack_documents(spark, spark.createDataFrame([], "doc_id long, text string"), PATH).count() == 0
