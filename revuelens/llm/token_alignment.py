"""Align the tokens that two tokenizers make of the same texts.

Both cut a text at byte offsets. Where they cut at the same place, the tokens before it cover the
same bytes, so the common cuts divide a text into the smallest groups of tokens that translate into
each other, and the two tokens that end at a cut are linked. Counted over a corpus, links show which
token of one vocabulary stands for one of the other, as needed to carry over embeddings.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revuelens.llm.storage import read_table, save

#: How byte-level vocabularies of this family divide a text before merging bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
#: White space before a word is divided before its last character. Very long runs are divided there
#: in advance, as the pattern would need too much memory for them.
LONG_BLANK = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{50000,}(?=.)", re.DOTALL)
#: Texts are aligned together until they hold so many bytes.
BLOCK_BYTES = 1 << 20
#: A longer text is merged in several places at once, each of so many bytes.
LANE_BYTES = 4096
#: Vocabularies have fewer ids than this.
MAX_IDS = 1 << 18
BYTE = re.compile(r"<0x([0-9A-F]{2})>")


class Tokenizers:
    """Both vocabularies: A, byte-level ranks, reads a text after a blank; B, a piece model, puts
    the blank there itself. Strings of special tokens are ordinary text to both."""

    def __init__(self, ranks: bytes, model: bytes):
        entries = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.a = tiktoken.Encoding("byte-level", pat_str=WORDS, mergeable_ranks=entries, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.a_size = np.zeros(max(entries.values()) + 1, np.int64)
        self.a_size[list(entries.values())] = [len(token) for token in entries]
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(byte[1], 16)]) if (byte := BYTE.fullmatch(piece)) else piece.replace("▁", " ").encode()
                        for piece in pieces]
        self.b_size = np.array([len(token) for token in self.b_bytes])


    def __call__(self, text: str | None) -> tuple[list[int], list[int]]:
        """The token ids of a text; none where B does not keep every byte. (A always does.)"""
        if not text:
            return [], []
        b, text = self.b.encode(text), " " + text
        if b"".join([self.b_bytes[i] for i in b]) != text.encode():
            return [], []
        start, a = 0, []
        for blank in LONG_BLANK.finditer(text) if len(text) > 50_000 else ():
            a += self.a.encode_ordinary(text[start:blank.end() - 1])
            start = blank.end() - 1
        return a + self.a.encode_ordinary(text[start:]), b


def common_cuts(a_ends: np.ndarray, b_ends: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``a_ends`` and ``b_ends``, two rising lists of byte offsets, that hold equal offsets.

    One lane begins behind each offset in ``starts``, which rises from the first byte. In every step
    all lanes compare the tokens that they point at and advance the one that ends first, or both.
    Lanes at their end are dropped.
    """
    state = np.array([np.searchsorted(ends, starts, "right") for ends in (a_ends, b_ends)])
    stop = np.concatenate((state[:, 1:], [[len(a_ends)], [len(b_ends)]]), axis=1)
    found = [np.empty((2, 0), np.int64)]
    while True:
        going = (state < stop).all(axis=0)
        if not going.all():
            state, stop = state[:, going], stop[:, going]
        if not state.size:
            break
        a, b = a_ends[state[0]], b_ends[state[1]]
        found.append(state[:, a == b])
        state = state + np.array([a <= b, b <= a])
    a, b = np.sort(np.concatenate(found, axis=1), axis=1)
    return a, b


@dataclass
class Block:
    """Some texts, one behind the other: the ids of their tokens, the end of each text in these, and the places of the
    tokens that end at common cuts, each for A and B; and how many cuts lie before the end of each text."""

    ids: list[np.ndarray]
    ends: list[np.ndarray]
    cuts: tuple[np.ndarray, np.ndarray]
    n_cuts: np.ndarray

    @classmethod
    def of(cls, texts: list[str | None], tokenizers: Tokenizers) -> Block:
        tokens = [tokenizers(text) for text in texts]
        ids = [np.fromiter(chain.from_iterable(text[side] for text in tokens), np.int64) for side in (0, 1)]
        ends = [np.array(list(accumulate(len(text[side]) for text in tokens)), np.int64) for side in (0, 1)]
        offsets = [np.cumsum(size[i]) for size, i in zip((tokenizers.a_size, tokenizers.b_size), ids, strict=True)]
        # Every text's end is a cut, so each begins a lane of its own.
        bounds = np.unique(np.append(0, np.append(0, offsets[0])[ends[0]]))
        starts = np.concatenate([np.arange(low, high, LANE_BYTES) for low, high in zip(bounds, bounds[1:])] or [bounds])
        cuts = common_cuts(*offsets, starts)
        return cls(ids, ends, cuts, np.searchsorted(cuts[0], ends[0]))

    def token_lists(self) -> list[pa.Array]:
        """Per text: ids and numbers of tokens before each cut, of A and of B."""
        lists = []
        for ids, ends, cuts in zip(self.ids, self.ends, self.cuts, strict=True):
            before = np.repeat(np.append(0, ends[:-1]), np.diff(self.n_cuts, prepend=0))
            lists += [_lists(ids, ends), _lists(cuts + 1 - before, self.n_cuts)]
        return lists

    def links(self) -> list[pa.Array]:
        """Per text: the numbers of tokens of A and B and of groups; a hash of all groups, written as
        ``a1,a2|b1;a3|b2,b3`` (empty for a text without tokens); and the ids linked at each cut."""
        (a, b), (a_cuts, b_cuts) = self.ids, self.cuts
        # Before the a of a group stands the b of all earlier ones, before its b also its own a.
        a_place = np.arange(len(a)) + np.repeat(np.append(0, b_cuts + 1)[:-1], np.diff(a_cuts, prepend=-1))
        b_place = np.arange(len(b)) + np.repeat(a_cuts + 1, np.diff(b_cuts, prepend=-1))
        names = np.empty(len(a) + len(b), object)
        names[a_place], names[b_place] = _names(",")[a], _names(",")[b]
        names[a_place[a_cuts]], names[b_place[b_cuts]] = _names("|")[a[a_cuts]], _names(";")[b[b_cuts]]
        hashes, start = [], 0
        for end in self.ends[0] + self.ends[1]:
            groups = "".join(names[start:end].tolist())[:-1]
            hashes.append(hashlib.sha256(groups.encode()).hexdigest() if groups else "")
            start = end
        return [*[pa.array(np.diff(ends, prepend=0)) for ends in (*self.ends, self.n_cuts)], pa.array(hashes, pa.string()),
                _lists(a[a_cuts], self.n_cuts), _lists(b[b_cuts], self.n_cuts)]


def _lists(values: np.ndarray, ends: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(values, pa.int32()))


@cache
def _names(separator: str) -> np.ndarray:
    """Every possible id as text, with a separator behind it."""
    return np.array([f"{i}{separator}" for i in range(MAX_IDS)], object)


def _in_blocks(docs: DataFrame, ranks_file: str, model_file: str, result: Callable[[Block], list[pa.Array]], schema: str) -> DataFrame:
    files = []
    for path in (ranks_file, model_file):
        with open(path, "rb") as file:
            files.append(file.read())
    shared = docs.sparkSession.sparkContext.broadcast(files)
    names = ["doc_id", *(column.split()[0] for column in schema.split(", "))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = Tokenizers(*shared.value)
        for batch in batches:
            texts, size, start = [], 0, 0
            for place, text in enumerate(batch["text"]):
                texts.append(text.as_py())
                size += len(texts[-1] or "")
                if size >= BLOCK_BYTES or place == batch.num_rows - 1:
                    yield pa.RecordBatch.from_arrays(
                        [batch["doc_id"][start:place + 1], *result(Block.of(texts, tokenizers))], names)
                    texts, size, start = [], 0, place + 1

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {schema}")


def align(docs: DataFrame, ranks_file: str, model_file: str) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, the token ids ``a_ids`` and ``b_ids`` of its text, and ``a_cuts`` and
    ``b_cuts``: for each common cut in order, the number of tokens before it.

    ``ranks_file`` holds the byte-level vocabulary A as ranks, ``model_file`` the piece model B; both are
    read here and sent to the tasks. Null and empty texts, and those that B does not keep byte for byte,
    have four empty lists. Rows with one id, or none, are aligned each for itself.
    """
    return _in_blocks(docs, ranks_file, model_file, Block.token_lists,
                      "a_ids array<int>, a_cuts array<int>, b_ids array<int>, b_cuts array<int>")


def link(docs: DataFrame, ranks_file: str, model_file: str) -> DataFrame:
    """Per row of ``docs``, aligned as by ``align``: ``doc_id``, the numbers ``n_a``, ``n_b`` and ``n_groups``, a hash of the
    groups, and the ids of the tokens that end at each cut, ``a_links`` and ``b_links``."""
    return _in_blocks(docs, ranks_file, model_file, Block.links, "n_a long, n_b long, n_groups long, groups_sha256 string, "
                      "a_links array<int>, b_links array<int>")


def _pairs(linked: DataFrame, *columns: str) -> DataFrame:
    return linked.select(*columns, F.inline(F.arrays_zip(F.col("a_links").alias("a"), F.col("b_links").alias("b"))))


def link_counts(linked: DataFrame) -> DataFrame:
    """How often each pair of ids is linked in ``a_links`` and ``b_links``: ``a``, ``b``, ``n`` and ``best``, whether no
    other pair of this ``b`` is more frequent.

    Two tokens can only end together if the bytes of one end with those of the other. A token has
    no more endings than bytes, so there are at most as many pairs as both vocabularies have bytes
    (about half a million), however large the corpus.
    """
    pairs = save(_pairs(linked).groupBy("a", "b").agg(F.count("*").alias("n")), "token-pairs")
    highest = pairs.groupBy(F.col("b").alias("of")).agg(F.max("n").alias("most"))
    return pairs.join(highest, F.col("b") == F.col("of")).select("a", "b", "n", (F.col("n") == F.col("most")).alias("best"))


def with_link_strength(linked: DataFrame) -> DataFrame:
    """Add to each row ``n_best``, its links that are the most frequent ones of their b, and ``count_sum``,
    the sum of all its links' counts. ``row`` must tell the rows apart."""
    counts = F.broadcast(link_counts(linked))  # bounded by the vocabularies, see there
    sums = _pairs(linked, F.col("row").alias("of")).join(counts, ["a", "b"]).groupBy("of").agg(
        F.count_if("best").alias("n_best"), F.sum("n").alias("count_sum"))
    return linked.join(sums, F.col("row") == F.col("of"), "left").drop("of").fillna(0, ["n_best", "count_sum"])


def alignment_report(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of each document in two vocabularies match, and how typical their links are."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    linked = link(read_table(spark, tables_dir, "documents"), f"{folder}/byte_bpe_50k.tiktoken", f"{folder}/piece_bpe_32k.model")
    linked = save(linked.withColumn("row", F.monotonically_increasing_id()), "token-links")
    return with_link_strength(linked).select(
        "doc_id", "n_a", "n_b", "n_groups", F.size("a_links").cast("long").alias("n_links"), "n_best", "count_sum", "groups_sha256")
