"""The corpus operators on small tables with odd rows: nulls, empty and long texts, ties, repeats.

All texts and credentials here are made up for the tests.
"""

import random

import pytest

import corpus_pipeline
from revuelens.llm import (credentials, decontamination, imatch, jaccard_join, mixing, quality, sharding,
                           toxicity, warc)
from revuelens.llm.components import components

DOCS = "doc_id long, text string, source string, shard string"


def _words(n, seed):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    base = _words(300, 1)
    near = base.replace(base.split()[150], "changed")
    texts = [base, base, near, None, "", "two words", "Two  WORDS", _words(300, 2), _words(20_000, 3), _words(60, 4)]
    rows = [(i, text, None if i % 4 == 0 else f"s{i % 3}", "x") for i, text in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[9], (None, "no id", "s1", None)], DOCS).cache()


def _sets(text):
    words = (text or "").encode().lower().split()
    return frozenset(zip(*[words[k:] for k in range(4)])) if len(words) > 3 else frozenset([tuple(words)] if words else [])


def test_near_copies_match_brute_force(spark):
    base, rng = _words(120, 7).split(), random.Random(7)
    texts = []
    for i in range(90):  # copies of one text with up to five changed words: more than a short index list
        words = list(base)
        for _ in range(i % 6):
            words[rng.randrange(len(words))] = f"w{rng.randrange(10**6)}"
        texts.append(" ".join(words))
    group = {i: i for i in range(len(texts))}
    sets = [_sets(text) for text in texts]
    for a in range(len(sets)):
        for b in range(a):
            shared = len(sets[a] & sets[b])
            if 100 * shared >= 85 * (len(sets[a]) + len(sets[b]) - shared) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    found = jaccard_join.similar_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {row.doc_id: row.component_id for row in found} == group
    assert {row.doc_id: row.n_shingles for row in found} == {i: len(s) for i, s in enumerate(sets)}


def test_one_of_each_group_stays(docs):
    kept = jaccard_join.one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(row.doc_id if row.doc_id is not None else -1 for row in kept.collect()) == [-1, 0, 3, 4, 5, 7, 8, 9]


def test_pipeline_drops_longer_copies(spark):
    base = _words(1000, 21)
    rows = [(1, base), (2, f"{base} {_words(200, 22)}"), (3, _words(300, 23))]
    kept = corpus_pipeline.drop_near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert {row.doc_id for row in kept.collect()} == {1, 3}


def test_components_of_a_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 100), (None, 3), (7, 99)], "a long, b long")
    assert {tuple(row) for row in components(edges).collect()} == {(i, 0) for i in [*range(41), 99]}


def test_credentials_are_linked_in_scope():
    key = "AKIA" + "ABCDEFGH12345678"
    secret = "wJalrXUtnFEMIK7MDENGbPxRfiCYEXAMPLEKEY12"
    assert [kind for kind, *_ in credentials.find_parts(f"{key} {secret}")] == ["access", "random"]
    assert credentials.find_parts("token: secret: abcdef") == [("assign", 0, 13)]
    assert credentials.find_parts(None) == []


def test_weak_credentials_need_company(spark):
    key, secret = "AKIA" + "ABCDEFGH12345678", "wJalrXUtnFEMIK7MDENGbPxRfiCYEXAMPLEKEY12"
    rows = [(1, f"{key}\n{secret}"), (2, secret), (3, key + " x" * 500 + " " + secret), (4, None)]
    found = credentials.find_credentials(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {row.doc_id: (len(row.parts), len(row.linked)) for row in found} == {1: (1, 1), 2: (0, 0), 3: (1, 0), 4: (0, 0)}


def test_long_secrets_are_linked(spark):
    secret = "".join(random.Random(3).choices("abcdefghijkLMNOPQRSTUVW0123456789", k=700))  # made up
    rows = [(1, f"{'x ' * 90}token={secret}\nhttps://a.example/"), (2, f"{secret}\nuser=somebody"),
            (3, f"token={secret}{' x' * 101} https://a.example/")]
    found = credentials.find_credentials(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {row.doc_id: sorted(part.kind for part in row.linked) for row in found} == {1: ["endpoint"], 2: ["random", "user"], 3: []}


def test_benchmark_passages_are_found_where_they_stand(spark, docs):
    item = "What is the name of the tall old tower that stands beside the river bank?"
    text = "Intro.  " + item.upper().replace(" ", "\n") + " the end"
    table = spark.createDataFrame([(1, text), (2, None), (3, "the river bank")], "doc_id long, text string")
    benchmark = spark.createDataFrame([("q", item), ("q", item), ("none", None), ("short", "river bank"), (None, "end")],
                                      "item_id string, text string")
    found = {row.doc_id: row.h for row in table.select(
        "doc_id", decontamination.benchmark_hits(table["text"], benchmark).alias("h")).collect()}
    assert (found[1].n_words, found[1].n_hit, list(found[1]["items"])) == (18, 15, ["q", "short"])
    assert [text[a:b] for a, b in found[1].spans] == [item.upper().replace(" ", "\n")[:-1]]
    assert (found[2].n_words, found[3].n_hit) == (0, 2)
    kept = decontamination.without_contaminated(docs, benchmark.where("false"))
    assert kept.columns == docs.columns and kept.count() == docs.count()


def test_targets_fill_up_to_their_caps(spark):
    sizes = spark.createDataFrame([("a", 10, 5.0), ("b", 100, 2.0), (None, 90, 1.0)], "source string, source_size long, weight double")
    targets = {row.source: row.target for row in mixing.fill_targets(sizes).collect()}
    assert targets == pytest.approx({"a": 30.0, "b": 170 * 2 / 3, None: 170 / 3})


def test_mix_meets_targets_with_whole_texts(docs):
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    got, given = mixed.collect(), docs.collect()
    assert {(row.doc_id, row.text) for row in got} <= {(row.doc_id, row.text) for row in given}
    sizes = [len((row.text or "").split()) for row in given]
    sources = len({row.source for row in given})
    assert abs(sum(len(row.text.split()) for row in got) - sum(sizes)) <= sources * (max(sizes) / 2 + 1)
    assert mixing.mix(docs.where("false")).count() == 0


def test_shards_fit_their_limit(docs):
    dealt = sharding.shard(docs.drop("shard"), limit=3000).collect()
    shards = {}
    for row in dealt:
        shards.setdefault(row.shard, []).append(len((row.text or "").encode()))
    assert len(dealt) == docs.count() and len(shards) > 2
    assert all(sum(sizes) <= 3000 or len(sizes) == 1 for sizes in shards.values())
    assert not any(a != b and a.startswith(b) for a in shards for b in shards)


def test_fingerprints(docs):
    terms = imatch.lexicon(docs)
    rows = docs.select("doc_id", imatch.fingerprint(docs["text"], terms).alias("f")).collect()
    prints = {row.doc_id: row.f for row in rows}
    assert prints[0] == prints[1] and prints[3] == prints[4] == [] and prints[0] != prints[7]
    following = imatch.with_next(docs.where("doc_id < 9"), "doc_id", ["doc_id"]).collect()
    assert {row.doc_id: row.next.doc_id for row in following} == {i: (i + 1) % 9 for i in range(9)}


def test_toxic_words_score_higher():
    texts = [_words(40, i) + (" dreadfool nastygram" if i % 4 == 0 else "") for i in range(400)]
    model = toxicity.fit(texts, [int(i % 4 == 0) for i in range(400)])
    distance = model.distance()
    scores = model.probability([distance(text) for text in (_words(40, 900) + " dreadfool nastygram", _words(40, 901), None)])
    assert scores[0] >= toxicity.TOXIC_FROM > max(scores[1:])
    assert toxicity.fit([], []).probability([0.5]) == [0.0]


def test_several_toxic_words_count_more_than_one():
    rude = _words(10, 77).split()  # words that ordinary texts use too, but only one at a time

    def text(seed, n_rude):
        return " ".join([_words(40, seed), *random.Random(seed).sample(rude, n_rude)])

    toxic = [int(i % 4 == 0) for i in range(600)]
    model = toxicity.fit([text(i, 4 if label else int(i % 4 == 1)) for i, label in enumerate(toxic)], toxic)
    distance = model.distance()
    for seed in range(900, 910):
        several, one = model.probability([distance(text(seed, n)) for n in (4, 1)])
        assert several >= toxicity.TOXIC_FROM > one


def test_quality_of_noise_and_prose(spark):
    prose = [(i, " ".join(f"{_words(9, 50 * i + k)}." for k in range(6))) for i in range(60)]
    noise = [(100 + i, _words(50, i).upper().replace(" ", "!! ")) for i in range(15)]
    found = quality.score_quality(spark.createDataFrame([*prose, *noise, (999, None)], "doc_id long, text string")).collect()
    assert {row.doc_id for row in found if row.keep} - {999} == {i for i, _ in prose}
    assert len(found) == 76


def test_derived_records_refer_to_their_response():
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nX-Kept: yes\r\n\r\n<p>One &amp; two</p><script>no</script><p>three"
    head = (f"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:1>\r\nWARC-Target-URI: http://a.example/\r\n"
            f"WARC-Date: 2024-01-01T00:00:00Z\r\nContent-Length: {len(http)}\r\n\r\n").encode()
    metadata, text = warc.derive(head + http + b"\r\n\r\n")
    assert metadata["refers_to"] == text["refers_to"] == "<urn:uuid:1>"
    assert b"http-header-x-kept: yes" in metadata["record"]
    assert text["record"].endswith(b"\r\n\r\nOne & two\nthree\r\n\r\n")
    assert warc.digest(b"One & two\nthree") == text["block_digest"]
    assert warc.derive(None) == warc.derive(b"no record") == []
