import os
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from koinonia.llm import byte_bpe


@pytest.fixture(scope="module")
def vocabulary():
    return byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS_FILE))


@pytest.fixture(scope="module")
def reference(vocabulary):
    ranks = {piece: i for i, piece in enumerate(vocabulary)}
    return tiktoken.Encoding("reference", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_same_ids_as_the_reference_library(vocabulary, reference):
    random.seed(1)
    letters = " \n\t\x1c 　ab'sé1٣.!漢字ll😀\x00 "
    texts = ["".join(random.choice(letters) for _ in range(random.randint(0, 14))) for _ in range(20_000)]
    texts += [" ", "a ", "  a", "a   b", "x" * 20_000, "it's 's", "<|endoftext|>", "One two, three.\nFour five"]
    got = [np.frombuffer(ids, np.int32).tolist() for ids in byte_bpe.Codec(vocabulary).encode(texts)]
    assert got == reference.encode_ordinary_batch(texts)


def test_every_piece_is_one_token(vocabulary):
    texts = {i: p.decode() for i, p in enumerate(vocabulary) if p.decode("utf-8", "ignore").encode() == p}
    encoder = byte_bpe.Codec(vocabulary).encoder
    whole = {i: t for i, t in texts.items() if encoder.split(t) == [t]}
    assert [np.frombuffer(x, np.int32).tolist() for x in encoder.encode(list(whole.values()))] == [[i] for i in whole]


def test_round_trip_in_spark(spark, documents, reference):
    texts = ["Plain text, twice. Plain text", "", None, "\n\n  gaps  ", "漢字 é 😀", "long " * 30_000]
    codec = byte_bpe.load(spark)
    docs = documents(list(enumerate(texts)))
    coded = docs.select("doc_id", byte_bpe.encode(F.col("text"), codec).alias("ids"))
    rows = {r["doc_id"]: r for r in coded.select("*", byte_bpe.decode(F.col("ids"), codec).alias("data")).collect()}
    for i, text in enumerate(texts):
        assert rows[i]["ids"] == reference.encode_ordinary(text or "")
        assert bytes(rows[i]["data"]) == (text or "").encode()


def test_unknown_and_null_ids_decode_to_nothing(spark):
    lists = spark.createDataFrame([(1, [72, None, 999_999, -5, 72]), (2, None), (3, [])], "id int, ids array<int>")
    got = {r["id"]: bytes(r["data"]) for r in lists.select("id", byte_bpe.decode(F.col("ids"), byte_bpe.load(spark)).alias("data")).collect()}
    assert got == {1: b"ii", 2: b"", 3: b""}


def test_a_word_is_encoded_once_whatever_mark_follows(vocabulary, reference):
    encoder = byte_bpe.Codec(vocabulary).encoder
    text = "so zorbel, zorbel. zorbel! zorbel; zorbel? zorbel"
    ids, ends = encoder.flat_ids(pa.array([text, None, ""]))
    assert ids.tolist() == reference.encode_ordinary(text) and ends.tolist() == [0, len(ids), len(ids), len(ids)]
    assert [chunk for chunk in encoder.known if b"zorbel" in chunk] == [b" zorbel"]


def test_a_process_gets_few_bytes_of_text_at_once(spark):
    @F.arrow_udf("long")
    def size(texts: pa.Array) -> pa.Array:
        return pa.array([texts.nbytes] * len(texts), pa.int64())

    byte_bpe.load(spark)
    texts = spark.range(0, 3_000, 1, 1).select(F.repeat(F.lit("word "), 1_000).alias("text"))
    assert texts.select(F.max(size("text"))).first()[0] < 2 * byte_bpe.TOGETHER
