"""Both tokenizer operators against the tokenizers library run over whole texts."""

import gc
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from cardlens.llm import token_store
from cardlens.llm.bpe_codec import ForcedCutCodec, encode_and_decode

#: Made up for the test: odd characters, token names and white space as plain text.
TEXTS = [
    None, "", " ", "\n\n  \t x  ", "The cat's 12 hats, they'll SAY: 'tis ½ off!", "a" * 5000,
    "ÉTÉ à la Straße Ñandú İstanbul ΑΣ Σ", "x<|endoftext|>  y<|startoftext|>", "<|endoftext|>",
    "日本語のテキスト 123 😀👍🏽", "é ﬁ  \x85\x1c\x00 tab", "🙂" * 300, "zzqx'S 'RE we'Re",
]


@pytest.fixture(scope="module")
def texts(sf001, spark):
    own = [r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").limit(120).collect()]
    rng = random.Random(3)
    noise = ["".join(chr(rng.choice([rng.randrange(1, 0x250), rng.randrange(32, 127)]))
                     for _ in range(rng.randrange(300))) for _ in range(200)]
    return TEXTS + own + noise


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, "other") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(5)


def test_codec_equals_library(documents, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    got = {r.doc_id: r for r in encode_and_decode(documents, path).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(got[i].ids, "<u4").tolist() == ids, text
        assert got[i].decoded == library.decode(ids, skip_special_tokens=False), text


def test_workers_keep_no_codec_after_their_task(spark, documents):
    def count(batches):
        gc.collect()
        held = sum(type(x).__name__ == "ForcedCutCodec" for x in gc.get_objects())
        yield from (pa.record_batch([pa.array([held])], ["held"]) for _ in batches)

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    assert encode_and_decode(documents, path).where("length(ids) > 0").count()
    held = spark.range(0, 8, 1, 8).mapInArrow(count, "held long").collect()
    assert [r.held for r in held] == [0] * 8


def test_words_are_cut_where_no_token_reaches():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")) as file:
        own = ForcedCutCodec(file.read())
    parts = own.fragments("thezqxjthe")
    assert len(parts) > 1 and "".join(parts) == "thezqxjthe"


def test_store_gives_ids_back_in_order(spark, documents, texts, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    store = str(tmp_path / "store")
    token_store.write_tokens(documents, store, path, end_id=2)
    tokens = token_store.read_tokens(spark, store)
    start = 0
    rows = sorted(token_store.add_starts(tokens, store).collect(), key=lambda r: r.doc_id)
    assert len(rows) == len(texts)
    for row, text in zip(rows, texts):
        ids = library.encode(text or "", add_special_tokens=False).ids + [2]
        packed = np.array(ids, "<u4").tobytes()
        assert (row.start, row.n_ids, zlib.crc32(row.ids)) == (start, len(ids),
                                                               zlib.crc32(packed)), text
        start += len(ids)


def test_any_id_is_read_without_the_others():
    rng = np.random.default_rng(1)
    for n in (0, 1, 7, 600, 5000):
        ids = (rng.integers(0, 2**32, n) >> rng.integers(0, 32, n)).astype(np.uint32)
        levels = token_store.pack(ids)
        assert (token_store.unpack(levels) == ids).all()
        assert [token_store.id_at(levels, i) for i in range(n)] == ids.tolist()


def test_empty_table_gives_empty_store(spark, documents, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    store = str(tmp_path / "store")
    token_store.write_tokens(documents.limit(0), store, path, end_id=2)
    tokens = token_store.read_tokens(spark, store)
    assert token_store.add_starts(tokens, store).count() == 0
    assert encode_and_decode(documents.limit(0),
                             os.path.join(os.environ["TOKENIZER_DIR"],
                                          "word_bpe_49k.json")).count() == 0
