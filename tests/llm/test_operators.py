"""Corpus operators against plain Python on small tables made up for these tests."""

import hashlib
import itertools
import os
import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from mlbatch.llm import ngram_join, words
from mlbatch.llm.components import connected_components
from mlbatch.llm.decontamination import benchmark_matches, remove_benchmark_text
from mlbatch.llm.line_dedup import drop_common_lines
from mlbatch.llm.mixing import mix_sources, mixed_documents
from mlbatch.llm.ngram_join import keep_one_of_each_group, similar_documents
from mlbatch.llm.quality import keep_good_documents, score_quality
from mlbatch.llm.sharding import shard_documents
from mlbatch.llm.token_counts import count_tokens, safe_pieces
from mlbatch.llm.toxicity import score_toxicity
from mlbatch.llm.url_filter import HostSegmenter, WordTable, _word_counts, judge_addresses, word_hashes
from mlbatch.llm.vector_search import top_inner_products

SCHEMA = "doc_id long, text string, source string, n_chars long, score double, component long, size string"
WORDS = [f"w{i}" for i in range(400)]


def table(spark, rows):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, s, len(t or ""), 0.5, 7, "x") for i, t, s in rows], SCHEMA)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    base = [rng.choices(WORDS, k=60) for _ in range(12)]
    out = []
    for i in range(90):
        text = list(rng.choice(base))
        for _ in range(rng.choice([0, 0, 1, 1, 2, 4])):
            text[rng.randrange(len(text))] = rng.choice(WORDS)
        out.append((i, " ".join(text), f"s{i % 4}"))
    out += [(100, None, None), (101, "", "s1"), (102, " \t\n", "s1"), (103, "One two", "s2"), (104, "one\ntwo", None), (None, "one two", "s1")]
    out += [(105, "long " * 30_000, "s0"), (3, out[3][1], "s3")]
    return out


def grams(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


def expected_groups(rows):
    sets = {i: grams(t) for i, t, _ in rows if i is not None}
    group = {i: i for i in sets}
    for _ in sets:
        for a, b in itertools.combinations(sets, 2):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 80 * len(sets[a] | sets[b]):
                group[a] = group[b] = min(group[a], group[b])
        if all(group[group[i]] == group[i] for i in group):
            break
    return sets, group


def test_similar_documents_match_all_pairs(spark, rows):
    sets, group = expected_groups(rows)
    found = similar_documents(table(spark, rows)).collect()
    assert len(found) == len(rows)
    for row in found:
        if row.doc_id is None:
            assert row.component_id is None
        else:
            assert (row.n_shingles, row.component_id) == (len(sets[row.doc_id]), group[row.doc_id])
    kept = keep_one_of_each_group(table(spark, rows))
    assert {r.doc_id for r in kept.collect()} == {i for i in group if group[i] == i} | {None}


def test_texts_that_share_an_id_keep_their_own_links(spark):
    """Made-up texts: two under one id, of which each has a near copy elsewhere."""
    texts = [[f"{name}{i}" for i in range(100)] for name in "abc"]
    near = [[*t[:-1], "end"] for t in texts]
    docs = [(5, texts[0]), (5, texts[1]), (2, near[0]), (9, near[1]), (5, texts[2])]
    docs = table(spark, [(i, " ".join(t), "s") for i, t in docs])
    assert sorted((r.doc_id, r.component_id) for r in similar_documents(docs).collect()) == [(2, 2), (5, 2), (5, 5), (5, 5), (9, 5)]
    assert sorted(r.doc_id for r in keep_one_of_each_group(docs).collect()) == [2, 5, 5, 5]


def test_repeats_of_a_row_are_compared_once(spark, monkeypatch):
    compared, link = [], ngram_join._group_links

    def counted(sets):
        compared.append(sets.count())
        return link(sets)

    monkeypatch.setattr(ngram_join, "_group_links", counted)
    text = [f"a{i}" for i in range(100)]
    docs = [(5, " ".join(text), "s")] * 300 + [(7, " ".join([*text[:-1], "end"]), "s")]
    found = similar_documents(table(spark, docs).repartition(8)).collect()
    assert len(found) == 301 and {r.component_id for r in found} == {5}
    assert compared == [2]


def test_a_common_passage_brings_no_texts_together(spark, monkeypatch):
    """Made-up texts: twelve, each with a near copy, that all open with the same notice."""
    met, link = [], ngram_join._meeting_links

    def counted(sets, visits):
        met.append(visits.count())
        return link(sets, visits)

    monkeypatch.setattr(ngram_join, "_meeting_links", counted)
    notice = [f"notice{i}" for i in range(60)]
    texts = [[*notice, *(f"{t}w{i}" for i in range(100))] for t in range(12)]
    docs = [(t, " ".join(text), "s") for t, text in enumerate(texts)] + [(t + 100, " ".join([*text[:-1], "end"]), "s") for t, text in enumerate(texts)]
    found = similar_documents(table(spark, docs)).collect()
    assert sorted((r.doc_id, r.component_id) for r in found) == [(i, i % 100) for i, _, _ in sorted(docs)]
    assert met == [0]


def test_operators_accept_empty_tables(spark):
    empty = table(spark, [])
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    bench = spark.createDataFrame([], "item_id long, text string")
    frames = [
        similar_documents(empty), mix_sources(empty), mixed_documents(empty), count_tokens(empty), drop_common_lines(empty),
        shard_documents(empty), score_toxicity(empty, labels), score_quality(empty, labels), benchmark_matches(empty, bench),
        top_inner_products(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.col("vec_id") % 2 == 0),
        judge_addresses(spark.createDataFrame([], "page_id long, url string"), [("net/", "block")]),
    ]
    assert [f.count() for f in frames] == [0] * len(frames)


def test_components_of_chains(spark):
    links = [(i, i + 1) for i in range(20)] + [(50, 40), (40, 45), (7, 7), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(1, 21)} | {45: 40, 50: 40}


def test_mixture_meets_targets(spark, rows):
    found = mix_sources(table(spark, rows)).collect()
    assert len(found) == len(rows)
    for source in {r.document.source for r in found}:
        own = [r for r in found if r.document.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 3
        assert all(0 <= r.taken <= 2 * r.size for r in own)
        assert own[0].source_size == sum(r.size for r in own)
    assert abs(sum(r.target for r in {r.document.source: r for r in found}.values()) - 1.5 * sum(r.size for r in found)) < 1e-6
    taken = mixed_documents(table(spark, rows)).collect()
    assert abs(sum(len((r.text or "").split()) for r in taken) - sum(r.taken for r in found)) <= 0


def test_stages_leave_other_columns_alone(spark, rows):
    """Every stage of a corpus pipeline on documents with columns named like those that the stages work with."""
    own = ("size", "target", "taken", "epochs", "whole", "cut_key", "cut_share", "source_size", "quality_score", "_quality_score", "_slot",
           "_hash", "_key", "_row", "_source", "document", "set_key", "node", "runs", "depth", "prefix", "taken_text", "component_id", "last", "label")
    docs = table(spark, rows).select("doc_id", "text", "source", "n_chars")
    docs = docs.withColumns({c: F.concat(F.lit(c), F.coalesce(F.col("doc_id").cast("string"), F.lit("-"))) for c in own})
    labels = spark.createDataFrame([(i, i % 2) for i in range(90)], "doc_id long, quality int")
    bench = spark.createDataFrame([("b", rows[3][1])], "item_id string, text string")
    kept = [keep_good_documents(docs, labels), keep_one_of_each_group(docs), remove_benchmark_text(docs, bench), mixed_documents(docs), shard_documents(docs)]
    for frame in kept:
        assert set(docs.columns) <= set(frame.columns)
        found = frame.collect()
        assert found and all(r[c] == f"{c}{'-' if r.doc_id is None else r.doc_id}" for r in found for c in own)


def test_high_scores_keep_their_order(spark):
    """Made-up vectors with inner products between 2**60 and 2**63."""
    values = [(0, [2.0**21, 0.0]), (1, [2.0**19, 1.0]), (2, [2.0**20.4, 0.0]), (3, [2.0**21.9, 0.5]), (4, [-(2.0**21.5), 0.0]), (5, [2.0**21.9 + 1, 0.0]), (6, [2.0**30, 0.0])]
    docs = spark.createDataFrame(values, "vec_id long, embedding array<double>")
    found = [(r["vec_id"], r["score"]) for r in top_inner_products(docs, F.col("vec_id") == 0, 5).orderBy("rank").collect()]
    whole = {i: [int(np.floor(1024 * x)) for x in v] for i, v in values}
    scores = {i: min(sum(a * b for a, b in zip(whole[0], v)), 2**63 - 1) for i, v in whole.items() if i}
    assert found == sorted(scores.items(), key=lambda r: (-r[1], r[0]))[:5] and found[1][1] > 2**62


def test_token_counts_equal_the_library(spark, rows):
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    odd = [*rows, (200, "a  b  <s> ▁ x　y 😀 " * 3000, "s0"), (201, "x" * 40_000, "s0")]
    found = sorted(tuple(r[:3]) for r in count_tokens(table(spark, odd)).where("doc_id IS NOT NULL").collect())
    assert found == sorted((i, len((t or "").encode()), len(model.encode(t or ""))) for i, t, _ in odd if i is not None)
    assert list(safe_pieces("aa bb  cc dd", 3)) == ["aa bb  cc", "dd"]


def test_common_lines(spark):
    common = "this line stands in very many of the documents here"
    docs = [(i, f"first {i}\n  {common.upper()}\t\nlast\n{common}", "s") for i in range(6)] + [(9, None, "s"), (None, common, "s")]
    found = {r.doc_id: r for r in drop_common_lines(table(spark, docs)).collect()}
    assert [found[i].n_dropped for i in range(6)] == [2, 2, 2, 2, 2, 0]
    assert (found[0].text, found[0].n_lines) == ("first 0\nlast", 4)
    assert (found[9].n_lines, found[9].text) == (1, "") and found[None].text == common


def test_shards_fit_their_limit(spark, rows):
    small = [r for r in rows if r[0] != 105]
    found = shard_documents(table(spark, rows), most_bytes=1500).collect()
    assert len(found) == len(rows)
    sizes = {}
    for row in found:
        sizes[row.shard] = sizes.get(row.shard, 0) + row.n_bytes
    assert all(r.shard_bytes == sizes[r.shard] for r in found)
    oversized = [s for s in sizes if sizes[s] > 1500]
    assert {r.doc_id for r in found if r.shard in oversized} >= {105} and len(oversized) == 1
    assert not any(a != b and b.startswith(a) for a in sizes for b in sizes)
    assert len({r.shard for r in shard_documents(table(spark, small), most_bytes=10**6).collect()}) == 1


def windows_hit(text, items):
    pattern = r"[a-z0-9\u0080-\U0010ffff]+"
    found, hit, ids = re.findall(pattern, (text or "").lower()), set(), set()
    for key, item in items:
        own = re.findall(pattern, (item or "").lower())
        for window in {tuple(own[i : i + 10]) for i in range(max(1, len(own) - 9))} if own else ():
            for at in range(len(found) - len(window) + 1):
                if tuple(found[at : at + len(window)]) == window:
                    hit |= set(range(at, at + len(window)))
                    ids.add(str(key))
    return len(found), len(hit), sorted(ids)


def test_benchmark_windows(spark, rows):
    rng = random.Random(3)
    letters = "abc"
    items = [(i, " ".join(rng.choices(letters, k=n))) for i, n in enumerate([14, 25, 12, 11, 6, 7])] + [(9, None), (10, "!")]
    docs = rows[:8] + [(300 + i, " ".join(rng.choices(letters, k=80)), "s") for i in range(20)] + [(400, None, "s"), (401, f"Keep this. {items[1][1].upper()}! And that, and more of the same clean text which goes on and on for a good while until nobody reads it.", "s")]
    bench = spark.createDataFrame(items, "item_id long, text string")
    expected = {i: windows_hit(t, items) for i, t, _ in docs}
    assert any(e[1] for e in expected.values())
    for row in benchmark_matches(table(spark, docs), bench).collect():
        assert (row.n_words, row.n_hit, row.item_ids) == expected[row.doc_id]
    cleaned = {r.doc_id: r for r in remove_benchmark_text(table(spark, docs), bench, most_coverage=0.6).collect()}
    assert all(windows_hit(r.text, items)[1] == 0 for r in cleaned.values())
    assert {i for i, e in expected.items() if e[1] == 0} <= set(cleaned)
    assert cleaned[401].text.startswith("Keep this. ! And that") and cleaned[401].n_chars == len(cleaned[401].text)


@pytest.mark.parametrize("k", [3, 50])
def test_top_inner_products(spark, k):
    rng = np.random.default_rng(2)
    vectors = [(i, rng.integers(-3, 4, 4).astype(float).tolist()) for i in range(40)]
    odd = [(50, None), (60, [1.0, None, 1.0, 1.0]), (70, [float("nan")] * 4), (80, [float("inf")] * 4), (7, vectors[7][1]), (90, [1.0, 2.0])]
    found = [tuple(r) for r in top_inner_products(spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>"), F.col("vec_id") % 10 == 0, k).collect()]
    expected = []
    for query, q in vectors[::10]:
        scores = sorted((-(1024**2) * int(np.dot(q, v)), i) for i, v in vectors if i != query)[:k]
        expected += [(query, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)]
    assert sorted(found) == expected


def test_pairs_of_words_make_a_text_toxic(spark):
    """Made-up rule: only both marked words together are toxic."""
    rng = random.Random(1)
    docs, labels = [], []
    for i in range(1500):
        text = rng.choices(WORDS[:50], k=20) + (["alpha"] if rng.random() < 0.5 else []) + (["omega"] if rng.random() < 0.5 else [])
        docs.append((i, " ".join(text), "s"))
        labels.append((i, int("alpha" in text and "omega" in text)))
    truth = dict(labels)
    found = score_toxicity(table(spark, [*docs, (5000, None, "s"), (None, "", "s")]), spark.createDataFrame([*labels, (3, None)], "doc_id long, toxic int")).collect()
    held = [r for r in found if r.held_out]
    assert len(found) == 1502 and len(held) > 200
    assert np.mean([r.predicted == truth[r.doc_id] for r in held if r.doc_id in truth]) > 0.97


def test_quality_separates_junk(spark):
    """Made-up junk: lines of symbols and shouting."""
    rng = random.Random(1)
    docs = [(i, " ".join(rng.choices(WORDS, k=30)) if i % 5 else " ".join(w.upper() + "!!" for w in rng.choices(WORDS, k=30)), "s") for i in range(600)]
    labels = spark.createDataFrame([(i, int(i % 5 > 0)) for i in range(600)], "doc_id long, quality int")
    found = score_quality(table(spark, [*docs, (5000, None, "s")]), labels).where("held_out").collect()
    assert np.mean([r.predicted == int(r.doc_id % 5 > 0) for r in found if r.doc_id < 600]) > 0.97
    kept = keep_good_documents(table(spark, docs), labels)
    assert kept.columns == table(spark, []).columns and 470 <= kept.count() <= 490


def test_addresses(spark):
    urls = [f"https://{h}.example.com/en/{i}" for i, h in enumerate(["casino-win", "garden-club", "bookshop"] * 20)]
    urls[57] = "https://win-casino.example.com/en/57"
    urls += ["http://winwin.example.com/en/1", "HTTP://A.Example.NET/en/x?q", "http://b.net", "http://x.org/fr/a#b", None, "no address"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.page_id: r for r in judge_addresses(pages, [("net/", "block"), ("example.net/en/", "allow"), ("org/fr/", "allow")]).collect()}
    assert [found[i].verdict for i in range(3)] == ["block", "allow", "allow"]
    assert found[60].verdict == "block"
    assert tuple(found[61])[1:5] == ("a.example.net", "/en/x", "example.net/en/", "allow")
    assert (found[62].rule, found[63].rule, found[64].host, found[65].verdict) == (None, "org/fr/", "", "allow")


def test_segmenter_cuts_joined_names():
    known = word_hashes(pa.array(["cheap", "flights", "book", "shop"]))
    assert HostSegmenter(WordTable.of(known, np.full(4, 50))).segment("cheapflights") == ["cheap", "flights"]


def test_names_of_single_hosts_are_not_words(spark):
    """Made-up hosts: a million names that occur once each do not make a joined name a word."""
    hosts = spark.range(1_000_000).select(F.concat(F.lit("n"), "id", F.lit(".com")).alias("host"))
    segmenter = HostSegmenter(_word_counts(hosts))
    for first, seed in [("cheap", "casino"), ("lucky", "poker"), ("free", "viagra"), ("mega", "jackpot"), ("best", "lottery")]:
        assert segmenter.segment(first + seed)[-1] == seed


def test_words_of_single_pages_weigh_the_same(spark):
    """Made-up addresses: two hosts, and in each path a word that no other page has."""
    host = F.when(F.col("id") % 3 == 0, "casino.example.com").otherwise("garden.example.com")
    pages = spark.range(600_000).select(F.col("id").alias("page_id"), F.concat(F.lit("http://"), host, F.lit("/p"), "id").alias("url"))
    scores = judge_addresses(pages, []).groupBy("host").agg(F.min("score").alias("low"), F.max("score").alias("high"), F.min("verdict").alias("verdict"))
    found = {r.host: r for r in scores.collect()}
    assert all(r.high - r.low < 1e-9 for r in found.values())
    assert (found["casino.example.com"].verdict, found["garden.example.com"].verdict) == ("block", "allow")


def test_word_hashes_do_not_depend_on_the_batch(monkeypatch):
    texts = ["Ab cD", "", None, "ab", "x" * 70 + " cd", "é É"]
    whole = words.split_words(*words.text_buffer(pa.array(texts)), words.SPACED)
    assert np.diff(whole.first).tolist() == [2, 0, 0, 1, 2, 2]
    assert whole.hashes[0] == whole.hashes[2] and whole.hashes[1] == whole.hashes[4] and whole.hashes[5] != whole.hashes[6]
    monkeypatch.setattr(words, "PIECE_BYTES", 16)
    pieces = words.split_words(*words.text_buffer(pa.array(texts)), words.SPACED)
    assert (pieces.hashes == whole.hashes).all()
    assert hashlib.sha256(whole.hashes.tobytes()).digest() == hashlib.sha256(pieces.hashes.tobytes()).digest()


def test_large_groups_link_through_their_typical_text(spark, monkeypatch):
    """Made-up groups of near copies, some of which only resemble each other, in blocks of a few rows."""
    monkeypatch.setattr(ngram_join, "BLOCK_ROWS", 5)
    rng = random.Random(9)
    rows = []
    for group in range(3):
        text = [f"g{group}w{i}" for i in range(120)]
        for _ in range(25):
            if rng.random() < 0.5:
                text[rng.randrange(len(text))] = f"x{rng.randrange(10**6)}"
            copy = list(text)
            copy[rng.randrange(len(text))] = "y"
            rows.append((len(rows), " ".join(copy), "s"))
    rng.shuffle(rows)
    _, group = expected_groups(rows)
    assert {r.doc_id: r.component_id for r in similar_documents(table(spark, rows)).collect()} == group


def test_overlaps_of_very_large_sets_are_exact():
    """Two sets just below and just above the threshold, too large for 32-bit floats."""
    size = 2_250_008
    for shared, linked in ((2_000_007, 0), (2_000_008, 1)):
        first, second = np.arange(size), np.concatenate([np.arange(shared), np.arange(size, 2 * size - shared)])
        assert (100 * shared >= 80 * (2 * size - shared)) == bool(linked)
        sets = pa.table({"node": [1, 2], "grams": pa.array([first, second], pa.list_(pa.int64()))})
        assert ngram_join._block_links(sets).num_rows == linked


def test_mixture_targets_follow_the_rule(spark):
    """Every target is worked out again, with sources that tie, null among them."""
    for sizes in ({"a": 3000, "b": 1, "c": 1, None: 3000}, {None: 5, "a": 5, "b": 5}, {"a": 1, "b": 700, "c": 90, "d": 90, None: 2}, {"x": 10}):
        names = sorted((s for s in sizes if s), key=str.encode) + [s for s in sizes if s is None]
        weights = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
        rest, full = 1.5 * sum(sizes.values()), set()
        while True:
            level = rest / sum(w for s, w in weights.items() if s not in full) if len(full) < len(sizes) else 0
            over = {s for s in sizes if s not in full and level * weights[s] > 2 * sizes[s]}
            if not over:
                break
            rest -= sum(2 * sizes[s] for s in over)
            full |= over
        docs = table(spark, [(i, "word " * n, s) for i, (s, n) in enumerate(sizes.items())])
        for row in mix_sources(docs).collect():
            source = row.document.source
            expected = 2 * sizes[source] if source in full else level * weights[source]
            assert row.target == pytest.approx(expected) and abs(row.taken - row.target) <= 1


def test_join_deletes_shuffles_on_the_way(spark, rows, monkeypatch):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    delete, deleted = ngram_join.delete_past_shuffles, []

    def shuffled():
        return set(re.findall(r"shuffle_\d+", disk.getAllFiles().mkString("\n")))

    def watched(session):
        own = shuffled() - before
        # Spark deletes files in the background, and lets go of a query a moment after its end; small tables don't take that long.
        until = time.monotonic() + 10
        while own <= shuffled() and time.monotonic() < until:
            delete(session)
            time.sleep(0.3)
        deleted.append(own - shuffled())

    monkeypatch.setattr(ngram_join, "delete_past_shuffles", watched)
    before = shuffled()
    similar_documents(table(spark, rows))
    assert len(deleted) == 2 and any(deleted)
