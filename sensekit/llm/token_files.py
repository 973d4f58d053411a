"""Token ids on disk: documents compressed one by one with a shared dictionary.

A zstandard dictionary is trained on the id arrays of some documents. Every document is a frame of its own, so a short one is
read without its neighbours and still compresses well. Frames are packed in ascending document order; each pack holds the
dictionary's hash and an index of offsets. The folder holds three tables: packs, parts (ids before each part) and dictionary.
"""

from __future__ import annotations

import hashlib
import json
import os
import re

import numpy as np
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ..session import fresh_path
from ..sources.tables import read_table
from .batches import add_computed, map_rows
from .storage import stored
from .tokenizer_files import broadcast_file, byte_symbols, tokenizer_path

END_ID = 1
ID_BYTES = 4  # ids are little-endian unsigned 32-bit integers
PACK_BYTES = 4 << 20
PACK = """part int, before bigint, first_id bigint, last_id bigint, dictionary string,
    doc_ids array<bigint>, n_tokens array<bigint>, offsets array<bigint>, frames binary"""


# How supported tokenizers split normalised text.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# The same for words of these characters, which normalisation only turns into lower case.
PLAIN = re.compile("[!-~À-ÖØ-öø-ÿ]+")
LETTERS_AND_DIGITS = {c for c in map(chr, range(256)) if PLAIN.fullmatch(c) and c.isalnum()}
PIECES = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-zß-öø-ÿ0-9]+")


class WordIds:
    """Ids of texts by a tokenizer that ignores case and white space; repeated words and their pieces are encoded once."""

    CACHED_WORDS = 700_000

    def __init__(self, data: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one core for each Spark task
        config = json.loads(data)
        steps = [step["type"] for step in (config.get("normalizer") or {}).get("normalizers", [])]
        splits = [step.get("pattern", {}).get("Regex") for step in (config.get("pre_tokenizer") or {}).get("pretokenizers", [])]
        if steps != ["NFC", "Replace", "Lowercase"] or splits != [SPLIT, None]:
            raise ValueError("only tokenizers that lower-case the text, drop white space and split words by kind of character are supported")
        self.tokenizer = Tokenizer.from_str(data.decode())
        self.model = self.tokenizer.model
        self.special = re.compile("|".join(re.escape(token["content"]) for token in config["added_tokens"]) or "(?!)").search
        self.symbols = byte_symbols()
        self.serialized = [i.to_bytes(ID_BYTES, "little") for i in range(self.tokenizer.get_vocab_size())]
        self.known: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}

    def _piece(self, piece: str) -> bytes:
        """Ids of a piece that the tokenizer splits no further before merging."""
        ids = self.pieces.get(piece)
        if ids is None:
            text = piece if piece.isascii() else "".join(map(self.symbols.__getitem__, piece.encode()))
            ids = b"".join([self.serialized[token.id] for token in self.model.tokenize(text)])
            if len(piece) < 64:
                self.pieces[piece] = ids
        return ids

    def _ids(self, word: str) -> bytes:
        ids = self.known.get(word)
        if ids is None:
            if not PLAIN.fullmatch(word) or self.special(word):
                ids = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
            elif word.isalpha():
                ids = self._piece(word.lower())
            else:
                ids = b"".join(map(self._piece, PIECES.findall(word.lower())))
            if len(word) < 64:
                self.known[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The serialized ids of ``text`` and the end id."""
        known, out = self.known, []
        if len(known) > self.CACHED_WORDS:
            known.clear()
        if len(self.pieces) > self.CACHED_WORDS:
            self.pieces.clear()
        for word in text.replace("\n", " ").split(" "):
            ids = known.get(word)
            if ids is None:
                core = word.rstrip(".,!?")
                # Closing marks after a letter or digit are words of their own.
                apart = core != word and core[-1:] in LETTERS_AND_DIGITS
                ids = self._ids(core) + self._ids(word[len(core) :]) if apart else self._ids(word)
                if len(word) < 64:
                    known[word] = ids
            out.append(ids)
        out.append(END_ID.to_bytes(ID_BYTES, "little"))
        return b"".join(out)


_ENCODERS: dict[str, WordIds] = {}


def _encoder(data: bytes) -> WordIds:
    """The encoder of this Python worker, with its word cache."""
    key = hashlib.sha256(data).hexdigest()
    if key not in _ENCODERS:
        _ENCODERS[key] = WordIds(data)
    return _ENCODERS[key]


def train_dictionary(samples: list[bytes], size: int = 64 << 10) -> bytes:
    """A zstandard dictionary for id arrays; where there are too few to train on, the samples themselves."""
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-size:].rjust(8, b"\0")


def write_token_files(docs: DataFrame, path: str, tokenizer: str, sample: int = 1000) -> None:
    """Encode ``docs`` (doc_id, text) and write them to the new folder ``path`` in ascending order of doc_id.

    ``sample`` documents, picked by a hash of their ids, train the dictionary. A null text has the end id only; documents
    without an id come first.
    """
    spark = docs.sparkSession
    model = broadcast_file(spark, tokenizer)
    docs = docs.select("doc_id", "text")

    def raw():
        encoder = _encoder(model.value)
        return lambda text: (encoder.encode(text or ""),)

    ids = docs.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    chosen = docs.join(F.broadcast(ids), "doc_id").limit(2 * sample)
    samples = [bytes(r[0]) for r in add_computed(chosen, "raw", "ids binary", ["text"], raw).select("raw.ids").collect()]
    data = train_dictionary(samples)
    name = hashlib.sha256(data).hexdigest()
    spark.createDataFrame([(name, bytearray(data))], "hash string, data binary").write.parquet(f"{path}/dictionary")
    shared = spark.sparkContext.broadcast(data)

    def compress():
        encoder, packer = _encoder(model.value), zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(shared.value))

        def one(text: str | None) -> tuple:
            ids = encoder.encode(text or "")
            return len(ids) // ID_BYTES, packer.compress(ids)

        return one

    frames = add_computed(docs, "doc", "n bigint, frame binary", ["text"], compress).select("doc_id", "doc.*")
    ordered = stored(frames, "frames").repartitionByRange("doc_id").sortWithinPartitions("doc_id")

    def pack(rows):
        part, before, held = TaskContext.get().partitionId(), 0, []

        def packed():
            ids, counts, data = zip(*held)
            offsets = [0]
            for frame in data:
                offsets.append(offsets[-1] + len(frame))
            known = [i for i in ids if i is not None] or [None]
            return part, before, known[0], known[-1], name, list(ids), list(counts), offsets, b"".join(data)

        size = 0
        for row in rows:
            held.append(row)
            size += len(row[2])
            if size >= PACK_BYTES:
                yield packed()
                before, held, size = before + sum(r[1] for r in held), [], 0
        if held:
            yield packed()

    map_rows(ordered, PACK, pack, batch_rows=1).write.parquet(f"{path}/packs")
    sizes = spark.read.schema(PACK).parquet(f"{path}/packs").groupBy("part").agg(F.sum(F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start")).write.parquet(f"{path}/parts")


def read_token_files(spark: SparkSession, path: str, doc_id: int | None = None) -> DataFrame:
    """doc_id, start (ids of all documents before), n_tokens and ids (serialized) of all documents, or of one.

    For one document only its pack is read, and only its frame decompressed.
    """
    data = {r.hash: bytes(r.data) for r in spark.read.parquet(f"{path}/dictionary").collect()}
    packs = spark.read.schema(PACK).parquet(f"{path}/packs")
    if doc_id is not None:
        packs = packs.where((F.col("first_id") <= doc_id) & (F.col("last_id") >= doc_id))
    packs = packs.join(spark.read.schema("part int, start bigint").parquet(f"{path}/parts"), "part")

    def unpack(rows):
        for start, name, ids, counts, offsets, frames in rows:
            if hashlib.sha256(data[name]).hexdigest() != name:
                raise ValueError(f"dictionary {name} is damaged")
            reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(data[name]))
            for i, (doc, n) in enumerate(zip(ids, counts)):
                if doc_id is None or doc == doc_id:
                    yield doc, start, n, reader.decompress(frames[offsets[i] : offsets[i + 1]])
                start += n

    rows = packs.select(F.col("start") + F.col("before"), "dictionary", "doc_ids", "n_tokens", "offsets", "frames")
    return map_rows(rows, "doc_id bigint, start bigint, n_tokens bigint, ids binary", unpack)


def document_tokens(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write the token files of ``documents`` and describe every document as read back from them."""
    path = fresh_path(spark, "token-files")
    write_token_files(read_table(spark, data_dir, "documents"), path, tokenizer or tokenizer_path("word_bpe_49k.json"))
    back = read_token_files(spark, path)
    return back.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
