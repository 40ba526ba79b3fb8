"""Token alignment against merging the byte offsets of each text by hand. All texts are made up for the tests."""

import hashlib
import os
import re
from collections import Counter

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from revuelens.llm import token_alignment

FOLDER = os.environ["TOKENIZER_DIR"]
FILES = f"{FOLDER}/byte_bpe_50k.tiktoken", f"{FOLDER}/piece_bpe_32k.model"
TEXTS = ["Plain words, twice: plain words.", "Größe  naïve\n\n\ttabs   and 😀 signs", "", None, " ", "a", "<|endoftext|> <s> </s>",
         "lost ▁ sign", "x" * 3000 + " y" * 2000, " " * 60_000 + "end", "don't 12345 !!", "Plain words, twice: plain words."]


def _byte_names():
    """Printable characters stand for themselves in byte-level vocabularies, others for 256 and up."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [byte for byte in range(256) if byte not in shown]
    return {chr(byte): byte for byte in shown} | {chr(256 + i): byte for i, byte in enumerate(hidden)}


def _by_hand(text, first, second):
    """Ids and end offsets of both tokenizers, none if bytes are lost."""
    if not text:
        return [], []
    names, a, b = _byte_names(), [], []
    for i in first.encode(" " + text, add_special_tokens=False).ids:
        a.append((i, bytes(names[sign] for sign in first.id_to_token(i))))
    for i in second.encode(text):
        piece = second.id_to_piece(i)
        byte = re.fullmatch("<0x(..)>", piece)
        b.append((i, bytes.fromhex(byte[1]) if byte else piece.replace("▁", " ").encode()))
    if any(b"".join(token for _, token in tokens) != (" " + text).encode() for tokens in (a, b)):
        return [], []
    ends = []
    for tokens in (a, b):
        at = 0
        ends.append([(at := at + len(token), i) for i, token in tokens])
    return ends


def _hash(a, b):
    common, groups = sorted({end for end, _ in a} & {end for end, _ in b}), []
    for start, end in zip([0, *common], common, strict=False):
        groups.append("|".join(",".join(str(i) for at, i in tokens if start < at <= end) for tokens in (a, b)))
    return hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""


@pytest.fixture(scope="module")
def expected():
    first = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    return [_by_hand(text, first, second) for text in TEXTS]


@pytest.fixture(scope="module")
def aligned(spark):
    docs = spark.createDataFrame([(i, text, "x") for i, text in enumerate(TEXTS)], "doc_id long, text string, a_ids string")
    return token_alignment.align(docs, *FILES).cache()


def test_ids_and_cuts_match_offsets_merged_by_hand(aligned, expected):
    for row in aligned.collect():
        a, b = expected[row.doc_id]
        assert (row.a_ids, row.b_ids) == ([i for _, i in a], [i for _, i in b])
        common = {end for end, _ in a} & {end for end, _ in b}
        assert row.a_cuts == [k + 1 for k, (end, _) in enumerate(a) if end in common]
        assert row.b_cuts == [k + 1 for k, (end, _) in enumerate(b) if end in common]


def test_links_are_counted_over_all_texts(spark, expected):
    links = [[(i, dict(b)[end]) for end, i in a if end in dict(b)] for a, b in expected]
    counts = Counter(link for text in links for link in text)
    most = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").coalesce(1)
    linked = token_alignment.link(docs, *FILES).withColumn("row", F.monotonically_increasing_id()).cache()
    found = {row.doc_id: row for row in token_alignment.with_link_strength(linked).collect()}
    for i, text in enumerate(links):
        assert list(zip(found[i].a_links, found[i].b_links, strict=True)) == text
        assert found[i].count_sum == sum(counts[link] for link in text)
        assert found[i].n_best == sum(counts[link] == most[link[1]] for link in text)
        assert found[i].groups_sha256 == _hash(*expected[i])


def test_an_empty_table_has_no_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert token_alignment.align(empty, *FILES).count() == 0
