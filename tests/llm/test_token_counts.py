import os
import random

import pytest
import sentencepiece
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as proto

from koinonia.llm import token_counts


def tokenizer(pieces, bytewise=False):
    """The library's own unigram tokenizer over the same pieces."""
    model = proto.ModelProto()
    model.pieces.add(piece="<unk>", score=0, type=proto.ModelProto.SentencePiece.UNKNOWN)
    for piece, score in pieces.items():
        model.pieces.add(piece=piece, score=score, type=proto.ModelProto.SentencePiece.NORMAL)
    for byte in range(256 if bytewise else 0):
        model.pieces.add(piece=f"<0x{byte:02X}>", score=0, type=proto.ModelProto.SentencePiece.BYTE)
    model.trainer_spec.byte_fallback = bytewise
    model.trainer_spec.model_type = proto.TrainerSpec.UNIGRAM
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.remove_extra_whitespaces = False
    return sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())


@pytest.fixture(scope="module")
def pieces():
    found, bytewise = token_counts.read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.PIECES_FILE))
    assert bytewise
    return found


@pytest.mark.parametrize("bytewise", [False, True])
def test_same_counts_as_the_tokenizer(pieces, bytewise):
    random.seed(4)
    counter, reference = token_counts.Counter(pieces, bytewise), tokenizer(pieces, bytewise)
    texts = ["".join(random.choice("the and ion er  é漢\n\t☃😀.A1") for _ in range(random.randint(0, 40))) for _ in range(5000)]
    texts += ["Plain words, in a sentence.", "a" * 5000, "  ", " x", "x ", "☃☃☃ ☃"]
    assert [counter.text(t)[0] for t in texts] == [len(ids) for ids in reference.encode(texts)]


def test_ties_follow_the_tokenizer():
    random.seed(5)
    pieces = {token_counts.SPACE: -1.0}
    while len(pieces) < 60:
        pieces[random.choice(["", token_counts.SPACE]) + "".join(random.choice("abc") for _ in range(random.randint(1, 4)))] = -float(random.randint(1, 4))
    counter, reference = token_counts.Counter(pieces), tokenizer(pieces)
    texts = ["".join(random.choice("aabbccd ") for _ in range(30)) for _ in range(3000)]
    assert [counter.text(t)[0] for t in texts] == [len(ids) for ids in reference.encode(texts)]


def test_counts_in_spark(spark, documents, pieces):
    texts = ["one two", None, "", "one two"]
    found = documents(list(enumerate(texts))).select("doc_id", token_counts.count(F.col("text"), token_counts.load(spark)).alias("c")).collect()
    want = len(tokenizer(pieces, True).encode("one two"))
    assert {r["doc_id"]: r["c"]["n_tokens"] for r in found} == {0: want, 1: 0, 2: 0, 3: want}
    empty = documents([(1, "x")]).limit(0)
    assert empty.select(token_counts.count(F.col("text"), token_counts.load(spark))).count() == 0
