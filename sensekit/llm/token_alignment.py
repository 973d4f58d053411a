"""How the tokens of one tokenizer correspond to those of another, over a whole corpus.

Both tokenizers cut the same bytes. Where both end a token, a group ends; within a group, tokens whose byte ranges overlap are
linked. How often a pair of ids is linked in the corpus tells which token of A stands for which token of B.

Most groups are one token of each side with the same bytes. A table made once from both vocabularies maps each A id to the B id
of the same bytes, so such pairs are counted in vectors as long as the vocabulary. Only the other pairs are shuffled, once
per chunk of documents; a chunk keeps the links of its distinct words, and every document is scored from these.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .batches import map_rows
from .storage import WIDE_ROWS, stored
from .token_lengths import PATTERN
from .tokenizer_files import broadcast_file, byte_symbols, tokenizer_path

# Cut before a run of white space that begins with a space: neither tokenizer joins characters across such a place.
WORDS = re.compile(r"\s+\S*(?:[^\S ]\s*\S*)*")
CHUNK_WORDS = 1 << 19
ALIGNED_WORDS = 1 << 14  # distinct words aligned at once
CHUNK = """chunk bigint, doc_ids array<bigint>, digests array<string>, sizes array<int>, words binary, totals binary,
    links binary, pairs binary, n binary"""


class Aligner:
    """Encodes many words at once with both tokenizers and links their tokens."""

    def __init__(self, byte_level: bytes, pieces: bytes):
        vocab, symbols = json.loads(byte_level)["model"]["vocab"], {symbol: byte for byte, symbol in byte_symbols().items()}
        ranks = {bytes(symbols[c] for c in token): i for token, i in vocab.items() if all(c in symbols for c in token)}
        self.a = tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.a_bytes = [b""] * (max(ranks.values()) + 1)
        for text, i in ranks.items():
            self.a_bytes[i] = text
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.b_bytes = []
        for i in range(self.b.vocab_size()):
            piece = self.b.id_to_piece(i)
            self.b_bytes.append(bytes([int(piece[1:-1], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode())
        # Where a piece and a single byte hold the same, the piece is what the model uses.
        plain = [i for i in range(self.b.vocab_size()) if not (self.b.is_control(i) or self.b.is_unknown(i))]
        by_bytes = {self.b_bytes[i]: i for i in sorted(plain, key=self.b.is_byte, reverse=True)}
        self.same = np.array([by_bytes.get(text, -1) for text in self.a_bytes])
        self.mark = self.b.piece_to_id("▁")
        self.sizes = [np.array([len(text) for text in side]) for side in (self.a_bytes, self.b_bytes)]
        self.pair_type = np.dtype(np.uint32 if len(self.a_bytes) * len(self.b_bytes) < 1 << 32 else np.int64)
        # Ids as text, within a group and at its side's end.
        self.inner = [np.array([f"{i}," for i in range(len(side))], object) for side in (self.a_bytes, self.b_bytes)]
        self.last = [np.array([f"{i}{end}" for i in range(len(side))], object) for side, end in ((self.a_bytes, "|"), (self.b_bytes, ";"))]

    def encode(self, words: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        b = self.b.encode([word[1:] for word in words], num_threads=1)  # the model puts a space before the text
        return [self.a.encode_ordinary(word) for word in words], [ids if word != " " else [self.mark] for word, ids in zip(words, b)]

    def align(self, words: list[str]) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray]:
        """Which words both tokenizers keep; and for these, the groups as text, the numbers of A tokens, B tokens, groups and
        links, and the linked pairs, one word after the other."""
        a, b = self.encode(words)
        kept = np.ones(len(words), bool)
        for ids, texts in ((a, self.a_bytes), (b, self.b_bytes)):
            for i, (word, row) in enumerate(zip(words, ids)):
                if b"".join([texts[t] for t in row]) != word.encode("utf-8", "replace"):
                    kept[i] = False
        a, b = ([row for row, good in zip(side, kept.tolist()) if good] for side in (a, b))
        n_a, n_b = (np.array([len(row) for row in side], np.int64) for side in (a, b))
        a, b = (np.fromiter(chain.from_iterable(side), np.int64) for side in (a, b))
        end_a, end_b = np.cumsum(self.sizes[0][a]), np.cumsum(self.sizes[1][b])
        # B tokens that overlap each A token.
        low, high = np.searchsorted(end_b, end_a - self.sizes[0][a], "right"), np.searchsorted(end_b, end_a)
        n_links = high - low + 1
        links = np.repeat(a, n_links) * len(self.b_bytes) + b[_ranges(low, n_links)]
        last_a = end_b[high] == end_a if len(a) else np.zeros(0, bool)
        last_b = np.zeros(len(b), bool)
        last_b[high[last_a]] = True
        # Each group's A tokens stand before its B tokens.
        stop_a, stop_b = np.flatnonzero(last_a) + 1, np.flatnonzero(last_b) + 1
        text = np.empty(len(a) + len(b), object)
        before = np.concatenate([[0], stop_b])
        text[np.arange(len(a)) + before[np.cumsum(last_a) - last_a]] = np.where(last_a, self.last[0][a], self.inner[0][a])
        text[np.arange(len(b)) + stop_a[np.cumsum(last_b) - last_b]] = np.where(last_b, self.last[1][b], self.inner[1][b])
        parts, ends = text.tolist(), np.cumsum(n_a + n_b).tolist()
        groups = ["".join(parts[start:end]) for start, end in zip([0, *ends], ends)]
        totals = np.stack([n_a, n_b, *_sums(np.stack([last_a, n_links], 1), n_a).T], 1)
        return kept, groups, totals, links


_ALIGNERS: dict[str, Aligner] = {}


def _aligner(byte_level: bytes, pieces: bytes) -> Aligner:
    """The aligner of this Python worker."""
    key = hashlib.sha256(byte_level + pieces).hexdigest()
    if key not in _ALIGNERS:
        _ALIGNERS[key] = Aligner(byte_level, pieces)
    return _ALIGNERS[key]


class _Chunk(dict):
    """Documents as numbers of distinct words, and the words' links as numbers of distinct pairs."""

    def __init__(self):
        self.docs: list[int | None] = []
        self.words: list[np.ndarray] = []
        self.size = 0

    def __missing__(self, word: str) -> int:
        self[word] = at = len(self)
        return at

    def add(self, doc_id: int | None, text: str | None) -> None:
        self.docs.append(doc_id)
        self.words.append(np.fromiter(map(self.__getitem__, WORDS.findall(" " + text)) if text else (), np.int64))
        self.size += len(self.words[-1])

    def row(self, number: int, aligner: Aligner) -> tuple:
        distinct = list(self)
        parts = [aligner.align(distinct[i : i + ALIGNED_WORDS]) for i in range(0, max(len(distinct), 1), ALIGNED_WORDS)]
        kept, totals, links = (np.concatenate([part[i] for part in parts]) for i in (0, 2, 3))
        groups = list(chain.from_iterable(part[1] for part in parts))
        place = np.where(kept, np.cumsum(kept) - 1, -1)
        docs, digests = [], []
        for words in self.words:
            words = place[words]
            if (words < 0).any():  # bytes got lost: no tokens
                words = words[:0]
            docs.append(words)
            text = "".join([groups[word] for word in words.tolist()])
            digests.append(hashlib.sha256(text[:-1].encode()).hexdigest() if text else "")
        words = np.concatenate(docs)
        pairs, links = np.unique(links, return_inverse=True)
        n = np.zeros(len(pairs), np.int64)
        np.add.at(n, links, np.repeat(np.bincount(words, minlength=len(groups)), totals[:, 3]))
        packed = (x.astype(np.int32).tobytes() for x in (words, totals, links))
        return number, self.docs, digests, [len(words) for words in docs], *packed, pairs.astype(aligner.pair_type).tobytes(), n.tobytes()


def _ranges(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The numbers start..start+length-1 of each row, one after the other."""
    return np.arange(length.sum()) + np.repeat(start - np.cumsum(length) + length, length)


def _sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sums over consecutive stretches of the given lengths."""
    ends = np.cumsum(lengths)
    running = np.concatenate([np.zeros((1, *values.shape[1:]), np.int64), np.cumsum(values, 0, dtype=np.int64)])
    return running[ends] - running[ends - lengths]


def align_documents(docs: DataFrame, byte_level_path: str, pieces_path: str) -> DataFrame:
    """For each document (doc_id, text), its tokens in both tokenizers and how common its links are in the corpus.

    n_a, n_b, n_groups and n_links count tokens, groups and links; n_best counts the links whose pair is the most frequent one of
    its B id (ties included), count_sum adds up the frequencies of all links; groups_sha256 is a digest of the groups. Null and
    empty texts, and texts that a tokenizer does not give back byte by byte, have no tokens: zeros and an empty digest.
    """
    spark = docs.sparkSession
    files = broadcast_file(spark, byte_level_path), broadcast_file(spark, pieces_path)
    aligner = Aligner(*[f.value for f in files])
    same, size, pair_type = spark.sparkContext.broadcast(aligner.same), len(aligner.b_bytes), aligner.pair_type

    def collect(rows: Iterator[tuple]) -> Iterator[tuple]:
        task, made = TaskContext.get().partitionId(), 0
        chunk, aligner = _Chunk(), _aligner(*[f.value for f in files])
        for row in rows:
            chunk.add(*row)
            if chunk.size >= CHUNK_WORDS:
                yield chunk.row((task << 32) + made, aligner)
                chunk, made = _Chunk(), made + 1
        if chunk.docs:
            yield chunk.row((task << 32) + made, aligner)

    chunks = stored(map_rows(docs.select("doc_id", "text"), CHUNK, collect, batch_rows=1), "aligned-chunks", **WIDE_ROWS)

    def count_same(rows: Iterator[tuple]) -> Iterator[tuple]:
        total = np.zeros(len(same.value), np.int64)
        for pairs, n in rows:
            pairs = np.frombuffer(pairs, pair_type).astype(np.int64)
            regular = same.value[pairs // size] == pairs % size
            np.add.at(total, pairs[regular] // size, np.frombuffer(n, np.int64)[regular])
        for a in np.flatnonzero(total).tolist():
            yield a * size + int(same.value[a]), int(total[a])

    def irregular(rows: Iterator[tuple]) -> Iterator[tuple]:
        for number, pairs, n in rows:
            pairs, n = np.frombuffer(pairs, pair_type).astype(np.int64), np.frombuffer(n, np.int64)
            for at in np.flatnonzero(same.value[pairs // size] != pairs % size).tolist():
                yield number, at, int(pairs[at]), int(n[at])

    regular = map_rows(chunks.select("pairs", "n"), "pair bigint, n bigint", count_same, 4096, read_rows=1)
    others = stored(map_rows(chunks.select("chunk", "pairs", "n"), "chunk bigint, at int, pair bigint, n bigint", irregular, 4096, read_rows=1), "irregular-pairs")
    counts = stored(regular.unionByName(others.select("pair", "n")).groupBy("pair").agg(F.sum("n").alias("n")), "pair-counts")
    top = counts.groupBy((F.col("pair") % size).alias("b")).agg(F.max("n").alias("top"))
    scored = counts.join(F.broadcast(top), F.col("pair") % size == F.col("b")).select("pair", "n", (F.col("n") == F.col("top")).alias("best"))
    # The pairs of equal bytes are no more than the vocabulary: they go to every task.
    vector, best = np.zeros(len(aligner.same), np.int64), np.zeros(len(aligner.same), bool)
    equal = spark.createDataFrame([(a * size + b,) for a, b in enumerate(aligner.same.tolist()) if b >= 0], "pair bigint")
    for row in scored.join(F.broadcast(equal), "pair").collect():
        vector[row.pair // size], best[row.pair // size] = row.n, row.best
    frequent = spark.sparkContext.broadcast((vector, best))
    answers = others.select("chunk", "at", "pair").join(scored, "pair").groupBy("chunk")
    answers = answers.agg(F.collect_list("at").alias("at"), F.collect_list("n").alias("pair_n"), F.collect_list("best").alias("best"))

    def score(rows: Iterator[tuple]) -> Iterator[tuple]:
        vector, vector_best = frequent.value
        for doc_ids, digests, sizes, words, totals, links, pairs, at, pair_n, pair_best in rows:
            a = np.frombuffer(pairs, pair_type).astype(np.int64) // size
            n, best = vector[a], vector_best[a]
            if at:
                n[at], best[at] = pair_n, pair_best
            words, links = np.frombuffer(words, np.int32), np.frombuffer(links, np.int32)
            totals = np.frombuffer(totals, np.int32).reshape(-1, 4)
            per_word = np.concatenate([totals, _sums(np.stack([best[links], n[links]], 1), totals[:, 3])], 1)
            yield from zip(doc_ids, *_sums(per_word[words], np.array(sizes)).T.tolist(), digests)

    columns = "doc_ids", "digests", "sizes", "words", "totals", "links", "pairs", "at", "pair_n", "best"
    out = "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, groups_sha256 string"
    return map_rows(chunks.join(answers, "chunk", "left").select(*columns), out, score, 4096, read_rows=1)


def document_alignment(spark: SparkSession, data_dir: str, byte_level_path: str | None = None, pieces_path: str | None = None) -> DataFrame:
    """Alignment of a byte-level and a piece tokenizer over all of ``documents``."""
    docs = read_table(spark, data_dir, "documents")
    return align_documents(docs, byte_level_path or tokenizer_path("byte_bpe_50k.json"), pieces_path or tokenizer_path("piece_bpe_32k.model"))
