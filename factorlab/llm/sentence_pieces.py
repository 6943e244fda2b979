"""Encode and decode texts with a merge-type SentencePiece vocabulary.

A text starts as single characters. An agenda of adjacent pairs whose union is a
piece, ordered by score, says what to merge next, until no pair is left. Characters
without a piece become byte pieces. A run of spaces and the word behind it never
merge with what follows, so every distinct one is encoded once per worker, and each
new one is checked against the sentencepiece library, a batch at a time. The agenda's
ids hold; a text for which the library has others is marked.
"""

from __future__ import annotations

import heapq
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SPACE = "▁"
#: Encoded chunks that a worker remembers, and the length up to which it does.
REMEMBERED, REMEMBERED_LENGTH = 600_000, 40
#: Documents that are handled at a time, which bounds a worker's memory.
SLICE = 100


class PieceCoder:
    """Encoder and decoder for one vocabulary, given as the bytes of its model file."""

    def __init__(self, model: bytes, remembered: int = REMEMBERED):
        self.remembered = remembered
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        lib, count = self.library, self.library.get_piece_size()
        pieces = [lib.id_to_piece(i) for i in range(count)]
        special = [lib.is_control(i) or lib.is_unknown(i) or lib.is_byte(i) for i in range(count)]
        self.ids = {p: i for i, p in enumerate(pieces) if not special[i]}
        self.cost = {p: -lib.get_score(i) for p, i in self.ids.items() if not lib.is_unused(i)}
        byte_ids = {int(pieces[i][3:-1], 16): i for i in range(count) if lib.is_byte(i)}
        self.byte_ids = [byte_ids.get(b, lib.unk_id()) for b in range(256)]
        self.bytes = [b"" if lib.is_control(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)]
        self.bytes[lib.unk_id()] = " ⁇ ".encode()
        for b, i in byte_ids.items():
            self.bytes[i] = bytes([b])
        crossing = any(re.search(f"[^{SPACE}]{SPACE}", p) for p in self.ids)
        # Line breaks and tabs that no longer piece holds merge with nothing, so texts are cut there too.
        self.alone = "".join(c for c in "\n\t\r" if not any(c in p for p in self.ids if len(p) > 1))
        self.chunks = re.compile("(?s).+" if crossing else "|".join([
            f" +[^ {self.alone}]*", f"[^ {self.alone}]+", *([f"[{self.alone}]+"] * bool(self.alone))
        ])).findall
        self.known: dict[str, bytes] = {}
        self.disputed: set[str] = set()

    def merge(self, chunk: str) -> list[int]:
        """Ids of a chunk by its agenda of adjacent pairs: best score first, then the leftmost."""
        cost, symbols = self.cost, list(chunk.replace(" ", SPACE))
        end = len(symbols)
        left, right = list(range(-1, end - 1)), list(range(1, end + 1))
        agenda = [(cost[pair], i, i + 1, pair) for i in range(end - 1)
                  if (pair := symbols[i] + symbols[i + 1]) in cost]
        heapq.heapify(agenda)
        while agenda:
            _, i, j, pair = heapq.heappop(agenda)
            if right[i] != j or symbols[i] + symbols[j] != pair:
                continue  # one of the two has merged with another symbol since
            symbols[i], symbols[j], after = pair, "", right[j]
            right[i], right[j] = after, -1
            if after < end:
                left[after] = i
                if (longer := pair + symbols[after]) in cost:
                    heapq.heappush(agenda, (cost[longer], i, after, longer))
            before = left[i]
            if before >= 0 and (longer := symbols[before] + pair) in cost:
                heapq.heappush(agenda, (cost[longer], before, i, longer))
        out: list[int] = []
        for symbol in filter(None, symbols):
            if (i := self.ids.get(symbol)) is not None:
                out.append(i)
            else:
                out.extend(self.byte_ids[b] for b in symbol.encode())
        return out

    def library_ids(self, chunks: list[str]) -> list[list[int]]:
        """What the sentencepiece library makes of each chunk.

        It puts a space in front of what it is given, but gives an empty text no ids at all.
        So a character that merges with nothing is put on the other end, and its ids taken off.
        """
        alone = self.alone[:1]
        given = [c[1:] + alone if c[0] == " " else alone + c for c in chunks]
        skip = len(self.library.encode(alone))
        return [ids[:len(ids) - len(alone)] if c[0] == " " else ids[skip:]
                for c, ids in zip(chunks, self.library.encode(given, num_threads=1))]

    def encode(self, texts: list[str]) -> tuple[list[bytes], list[bool]]:
        """The ids of each text as 32-bit integers, and whether the library has the same."""
        if len(self.known) > self.remembered:
            self.known.clear()
            self.disputed.clear()
        split = [self.chunks(" " + t.replace(SPACE, " ")) if t else [] for t in texts]
        known = self.known
        new = list({c for chunks in split for c in chunks if c not in known})
        fresh = {}
        for chunk, expected in zip(new, self.library_ids(new)):
            ids = self.merge(chunk)
            fresh[chunk] = array("i", ids).tobytes()
            if ids != expected:
                self.disputed.add(chunk)
        known.update(fresh)
        out = [b"".join(map(known.__getitem__, chunks)) for chunks in split]
        confirmed = [not self.disputed or self.disputed.isdisjoint(chunks) for chunks in split]
        for chunk in fresh:
            if len(chunk) > REMEMBERED_LENGTH:
                del known[chunk]
        return out, confirmed

    def decode(self, ids: list[int]) -> str:
        """The text of the ids, without the space that encoding puts in front."""
        return b"".join(map(self.bytes.__getitem__, ids)).decode("utf-8", "replace")[1:]


@lru_cache(maxsize=2)
def coder(model: bytes, remembered: int) -> PieceCoder:
    return PieceCoder(model, remembered)


def encode_texts(docs: DataFrame, text: str, model_path: str, ids: str = "ids", decoded: str = "decoded",
                 remembered: int = REMEMBERED) -> DataFrame:
    """Add the ``ids`` of each text, the text that they decode to, and ``confirmed``.

    No begin or end ids, no sampling. Null counts as the empty text, which has no ids.
    ``confirmed`` is false if the sentencepiece library encodes a part of the text otherwise.
    Columns of the three names are replaced; the others pass through. ``model_path`` is
    read here and its content sent along, so the tasks need no such file. A worker keeps the
    ids of up to ``remembered`` chunks: more save time, fewer save memory.
    """
    with open(model_path, "rb") as f:
        model = f.read()
    kept = [c for c in docs.columns if c not in (ids, decoded, "confirmed")]
    schema = T.StructType([*(docs.schema[c] for c in kept), T.StructField(ids, T.ArrayType(T.IntegerType(), False)),
                           T.StructField(decoded, T.StringType()), T.StructField("confirmed", T.BooleanType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = coder(model, remembered)
        for whole in batches:
            for at in range(0, whole.num_rows, SLICE):
                batch = whole.slice(at, SLICE)
                texts = [t or "" for t in batch.column(batch.schema.get_field_index(text)).to_pylist()]
                coded, confirmed = own.encode(texts)
                values = np.frombuffer(b"".join(coded), np.int32)
                ends = np.cumsum([0, *(len(c) // 4 for c in coded)]).astype(np.int32)
                back = [own.decode(array("i", c).tolist()) for c in coded]
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(batch.schema.get_field_index(c)) for c in kept),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(values)), pa.array(back, pa.string()),
                     pa.array(confirmed, pa.bool_())], names=[*kept, ids, decoded, "confirmed"])

    return docs.mapInArrow(run, schema)


def ids_digest(ids: Column) -> Column:
    """SHA-256 of the decimal ids joined by commas."""
    return F.sha2(F.array_join(ids.cast("array<string>"), ","), 256)


def encoded_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of the ids and the decoded text for every text of ``documents``."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet")).select("doc_id", "text")
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_texts(docs, "text", model).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), ids_digest(F.col("ids")).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"), "confirmed")
