"""Byte-level BPE encoding and decoding with a SentencePiece model.

The model is written straight from a vocabulary of byte strings and ranks:
every byte becomes one letter, so each entry turns into an ordinary piece,
scored by its negative rank, and normalisation is the identity. Texts are cut
by the vocabulary's split pattern, each part is encoded by itself, and
decoding maps ids back to their bytes.

Defined cases: a null text counts as empty; an empty text has no tokens;
null or unknown ids decode to nothing; very long parts are encoded whole.
"""

from __future__ import annotations

import base64
import functools
import os
import sys
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType
from sentencepiece import sentencepiece_model_pb2 as proto

# The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_50k.tiktoken"

# Each byte stands as the letter this far above it, clear of white space and controls.
LETTERS_FROM = 0x100
# Chunks that a process remembers, and bytes of text that are cut and looked up together.
REMEMBERED = 400_000
TOGETHER = 1 << 22
# Bounds what Spark hands to a Python process at once; its own bound gives each process up to 64 MB of text and twice that in ids.
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
# Stands between parts that the model encodes in one call; no merge crosses it, as no piece has it.
BETWEEN = LETTERS_FROM + 256
PARTS_IN_A_CALL = 1_000

# ASCII white space, other ASCII characters by kind, and bytes that surely end another character than white space.
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
WORD = np.array([i < 128 and chr(i).isalnum() for i in range(256)])
MARK = np.array([33 <= i < 127 and not chr(i).isalnum() for i in range(256)])
NOT_SPACE = np.array([33 <= i < 128 or i < 9 or 14 <= i < 28 for i in range(256)])


def read_ranks(path: str) -> list[bytes]:
    """The vocabulary's byte strings in rank order."""
    with open(path, "rb") as lines:
        pairs = [line.split() for line in lines if line.strip()]
    ranked = sorted((int(rank), base64.b64decode(piece)) for piece, rank in pairs)
    if [rank for rank, _ in ranked] != list(range(len(ranked))):
        raise ValueError(f"ranks in {path} are not 0 to {len(ranked) - 1}")
    return [piece for _, piece in ranked]


def as_letters(data: bytes) -> str:
    return "".join(chr(LETTERS_FROM + b) for b in data)


def serialise(vocabulary: list[bytes]) -> bytes:
    """A SentencePiece BPE model whose ids are the vocabulary's ranks."""
    model = proto.ModelProto()
    for rank, piece in enumerate(vocabulary):
        model.pieces.add(piece=as_letters(piece), score=-rank, type=proto.ModelProto.SentencePiece.NORMAL)
    model.pieces.add(piece="<unk>", score=0, type=proto.ModelProto.SentencePiece.UNKNOWN)
    model.trainer_spec.model_type = proto.TrainerSpec.BPE
    model.trainer_spec.unk_id = len(vocabulary)
    model.trainer_spec.bos_id = model.trainer_spec.eos_id = model.trainer_spec.pad_id = -1
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.add_dummy_prefix = False
    model.normalizer_spec.remove_extra_whitespaces = False
    model.normalizer_spec.escape_whitespaces = False
    return model.SerializeToString()


def sure_cuts(data: np.ndarray) -> np.ndarray:
    """Places where the split pattern always cuts: before white space, and before a mark that follows a letter or digit.

    Some places after characters beyond ASCII are left out, where white space could precede.
    """
    space, before = SPACE[data], data[:-1]
    places = np.flatnonzero((space[1:] & ~space[:-1]) | (MARK[data[1:]] & WORD[before])) + 1
    last, second, third = (data[places - i] for i in (1, 2, 3))
    doubtful = ((second == 0xC2) & ((last == 0x85) | (last == 0xA0))) | ((third >= 0xE1) & (third <= 0xE3) & np.isin(second, [0x80, 0x81, 0x9A]))
    return places[NOT_SPACE[last] | ((last >= 128) & ~doubtful)]


class Encoder:
    """Encodes in one process; remembers the words it met lately."""

    def __init__(self, vocabulary: list[bytes], model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.split = regex.compile(PATTERN).findall
        self.whole = {piece: i for i, piece in enumerate(vocabulary)}
        self.known: dict[bytes, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of every text, four bytes each."""
        ids, ends = self.flat_ids(pa.array(texts, pa.large_string()))
        return [ids[a:z].tobytes() for a, z in zip(ends, ends[1:])]

    def flat_ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts; those of text i lie from ``ends[i]`` to ``ends[i + 1]``. Null texts have none."""
        texts = texts.cast(pa.large_string())
        if texts.null_count:
            texts = texts.fill_null("")
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        whole = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
        ids, ends, row = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)], 0
        while row < len(texts):
            stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + TOGETHER, "right")) - 1)
            edges = offsets[row : stop + 1] - offsets[row]
            data = whole[offsets[row] : offsets[stop]]
            cuts = np.sort(np.concatenate([sure_cuts(data), edges]), kind="stable")
            cuts = cuts[np.concatenate([[True], cuts[1:] != cuts[:-1]])]
            # Every different chunk is encoded once, and its ids are copied to all its places.
            buffers = [None, pa.py_buffer(cuts), pa.py_buffer(data)]
            chunks = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(cuts) - 1, buffers).dictionary_encode()
            different = chunks.dictionary.to_pylist()
            self.learn(different)
            found = pa.array(map(self.known.__getitem__, different), pa.large_binary()).take(chunks.indices)
            stops = np.frombuffer(found.buffers()[1], np.int64)[: len(cuts)] // 4
            ids.append(np.frombuffer(found.buffers()[2] or b"", np.int32)[: stops[-1]])
            ends.append(ends[-1][-1] + stops[np.searchsorted(cuts, edges[1:])])
            row = stop
        return np.concatenate(ids), np.concatenate(ends)

    def learn(self, chunks: list[bytes]) -> None:
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = [c for c in chunks if c not in self.known]
        # An ASCII word, with a space before it or not, is one part.
        parts = [[c] if c.isalpha() or (c[:1] == b" " and c[1:].isalpha()) else [p.encode() for p in self.split(c.decode())] for c in new]
        raw = list(chain.from_iterable(parts))
        if not raw:
            self.known.update((c, b"") for c in new)
            return
        ends = np.cumsum(np.fromiter(map(len, raw), np.int64, len(raw)) + 1)
        letters = np.full(ends[-1], BETWEEN, "<u2")
        inside = np.ones(len(letters), bool)
        inside[ends - 1] = False
        letters[inside] = np.frombuffer(b"".join(raw), np.uint8).astype("<u2") + LETTERS_FROM
        text, stops = letters.tobytes().decode("utf-16-le"), [0, *ends[PARTS_IN_A_CALL - 1 : -1 : PARTS_IN_A_CALL].tolist(), len(letters)]
        ids = np.fromiter(chain.from_iterable(self.model.encode([text[a:z] for a, z in zip(stops, stops[1:])], num_threads=1)), np.int32)
        last = (np.flatnonzero(ids == len(self.whole)) * 4).tolist()
        packed = ids.tobytes()
        # A part that is itself in the vocabulary is one token, whatever merges would give.
        found = iter([packed[a:z] if z - a == 4 or (whole := self.whole.get(part)) is None else whole.to_bytes(4, sys.byteorder)
                      for part, a, z in zip(raw, [0, *[z + 4 for z in last]], last)])
        self.known.update((c, next(found) if len(own) == 1 else b"".join(islice(found, len(own)))) for c, own in zip(new, parts))


class Codec:
    """A vocabulary and its model; each process prepares only the direction that it works in."""

    def __init__(self, vocabulary: list[bytes]):
        self.vocabulary = vocabulary
        self.model = serialise(vocabulary)

    @functools.cached_property
    def encoder(self) -> Encoder:
        return Encoder(self.vocabulary, self.model)

    @functools.cached_property
    def pieces(self) -> pa.Array:
        return pa.array(self.vocabulary, pa.large_binary())

    def encode(self, texts: list[str]) -> list[bytes]:
        return self.encoder.encode(texts)

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> pa.Array:
        """The bytes of many lists of ids; list i takes the ids from ``ends[i]`` to ``ends[i + 1]``."""
        pieces = self.pieces.take(pa.array(ids))
        stops = np.frombuffer(pieces.buffers()[1], np.int64)[: len(ids) + 1]
        return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(stops[ends]), pieces.buffers()[2]])


def load(spark: SparkSession, folder: str | None = None, file: str = RANKS_FILE):
    """Share the codec, about two megabytes, with all executors.

    ``folder`` holds the rank file; by default the one named by TOKENIZER_DIR.
    Unless the session bounds the bytes of an Arrow batch itself, they are
    bounded to what is encoded together, so that memory stays small.
    """
    if spark.conf.get(BATCH_BYTES, None) is None:
        spark.conf.set(BATCH_BYTES, str(TOGETHER))
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], file)
    return spark.sparkContext.broadcast(Codec(read_ranks(path)))


def encode(text: Column, codec) -> Column:
    """Token ids of every text, as array<int>."""

    @F.arrow_udf(ArrayType(IntegerType()))
    def ids(texts: pa.Array) -> pa.Array:
        flat, ends = codec.value.encoder.flat_ids(texts)
        return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(flat))

    return ids(text)


def decode(ids: Column, codec) -> Column:
    """The bytes that token ids stand for."""

    @F.arrow_udf(BinaryType())
    def data(lists: pa.Array) -> pa.Array:
        own = codec.value
        ids = lists.flatten().fill_null(-1).to_numpy(zero_copy_only=False)
        ends = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy(), dtype=np.int64)])
        known = (ids >= 0) & (ids < len(own.pieces))
        if not known.all():
            ends, ids = np.concatenate([[0], np.cumsum(known)])[ends], ids[known]
        return own.decode(ids, ends).cast(pa.binary())

    return data(F.coalesce(ids, F.array()))
