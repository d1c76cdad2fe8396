"""Text operators against plain versions on small rows, odd ones included. All texts are made up for the test."""

from __future__ import annotations

import collections
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from goldlake.llm import decontamination, line_dedup, near_dedup, packing, quality, secrets, sharding, toxicity, url_filter
from goldlake.llm.components import connected_components

SCHEMA = "doc_id long, text string, n_chars long, label string"
WORDS = [f"w{i}" for i in range(400)]


def _docs(spark, texts):
    return spark.createDataFrame([(i, t, len(t or ""), "x") for i, t in enumerate(texts)], SCHEMA)


def _prose(rng, n):
    return " ".join(rng.choices(WORDS, k=n))


def test_components_of_chains_stars_and_repeats(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, k) for k in range(101, 130)] + [(7, 7), (200, 201), (201, 200), (None, 3)]
    found = dict(tuple(r) for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    want = {i: 1 for i in range(1, 41)} | {k: 100 for k in range(100, 130)} | {200: 200, 201: 200}
    assert found == want
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("keep_first", [False, True])
def test_shared_lines(spark, keep_first):
    texts = [None, "", "\n\n"] + [f"  Shared LINE\t\nown {i}\nshared line" for i in range(12)] + ["few\nfew"] * 2
    out = line_dedup.drop_shared_lines(_docs(spark, texts), min_documents=10, keep_first=keep_first)
    assert out.columns == ["doc_id", "text", "n_chars", "label"]
    found = {r.doc_id: r.text for r in out.collect()}
    assert len(found) == len(texts) and found[0] is None and found[1] == "" and found[2] == "\n\n" and found[15] == "few\nfew"
    holders = [k for k in range(3, 15) if "ared" in found[k]]
    assert len(holders) == (1 if keep_first else 0)
    assert all(f"own {k - 3}" in found[k] for k in range(3, 15))


def test_repeats_inside_a_document_count_once_across_tasks(spark):
    texts = ["same\n" * 5000] + [f"same\nown {i}" for i in range(8)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = {r.doc_id: r.text for r in line_dedup.drop_shared_lines(_docs(spark, texts), min_documents=10, keep_first=False).collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert found == dict(enumerate(texts))


def test_long_lines_stay_once_from_two_documents_on(spark):
    long, short = " ".join(WORDS[:51]), " ".join(WORDS[:50])
    texts = [f"{long}\n{short}\nown {i}" for i in range(2)] + [f"{short} x\n{short} x\nonly here"]
    found = {r.doc_id: r.text for r in line_dedup.drop_shared_lines(_docs(spark, texts), long_documents=2).collect()}
    assert sorted(found[i].count(long) for i in range(2)) == [0, 1]
    assert all(f"{short}\nown {i}" in found[i] for i in range(2)) and found[2] == texts[2]
    assert {r.text for r in line_dedup.drop_shared_lines(_docs(spark, texts)).collect()} == set(texts)


def test_benchmark_words_in_any_number_of_passes(spark):
    rng = random.Random(3)
    items = [(i, _prose(rng, n)) for i, n in enumerate([30, 12, 10, 4, 1, 0])] + [(6, None), (7, _prose(rng, 15))]
    texts = [None, "", "W3 w4", _prose(rng, 300)]
    texts += [f"{_prose(rng, 20)} {items[k][1].upper()}! {_prose(rng, 9)}" for k in (0, 1, 3)]
    texts.append(" ".join([items[7][1]] * 3))
    tokens = lambda t: re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").encode().lower())
    want = {}
    for i, text in enumerate(texts):
        own, hit, found = tokens(text), set(), set()
        for item, passage in items:
            words = tokens(passage)
            size = min(10, len(words))
            for k in range(len(words) - size + 1) if words else ():
                for p in range(len(own) - size + 1):
                    if own[p:p + size] == words[k:k + size]:
                        hit.update(range(p, p + size))
                        found.add(item)
        want[i] = (len(own), len(hit), sorted(found))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for block in (10, 10**9):
        rows = decontamination.benchmark_matches(_docs(spark, texts), benchmark, block_bytes=block).collect()
        assert {r.doc_id: (r.found.n_words, sum(s.end - s.start for s in r.found.spans), r.found["items"]) for r in rows} == want
    kept = {r.doc_id for r in decontamination.drop_contaminated(_docs(spark, texts), benchmark).collect()}
    assert kept == {i for i, (_, hit, _) in want.items() if not hit}


def test_near_duplicate_groups_in_small_and_split_groups(spark):
    rng = random.Random(5)
    texts = [None, "", "one", "ONE", "one two"]
    for _ in range(6):
        base = _prose(rng, 120).split()
        for changes in (0, 0, 2, 4, 9, 14, 20):
            words = list(base)
            for k in rng.sample(range(120), changes):
                words[k] = "new" + str(rng.random())
            texts.append(" ".join(words))
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[k:k + 2]) for k in range(max(1, len(words) - 1))} if words else set())
    name = list(range(len(texts)))
    for _ in texts:
        for a in range(len(texts)):
            for b in range(a):
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    name[a] = name[b] = min(name[a], name[b])
    for group_bytes in (near_dedup.GROUP_BYTES, 500):
        rows = near_dedup.near_duplicate_groups(_docs(spark, texts), 2, group_bytes=group_bytes).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {
            i: (len(sets[i]), name[i], name[i] == i) for i in range(len(texts))}


def test_copies_that_only_resemble_their_original_stay_one_group_when_split(spark):
    rng = random.Random(11)
    texts = []
    for family in range(6):
        base = [f"f{family}w{i}" + "x" * 250 for i in range(400)]
        for copy in range(11):
            words = list(base)
            for k in rng.sample(range(400), 36 if copy != 6 else 0):
                words[k] = f"new{copy}x{k}"
            texts.append(" ".join(words))
    sets = [set(t.split()) for t in texts]
    alike = [{b for b in range(66) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])} for a in range(66)]
    assert all(alike[a] == (set(range(a - 6, a + 5)) if a % 11 == 6 else {a, a - a % 11 + 6}) for a in range(66))
    rows = near_dedup.near_duplicate_groups(_docs(spark, texts), 1, group_bytes=500_000).collect()
    assert {r.doc_id: r.component_id for r in rows} == {a: a - a % 11 for a in range(66)}


def test_packing_is_an_exact_round_trip_with_little_padding(spark):
    rng = random.Random(8)
    texts = [None, "", "é" * 3000, "<|endoftext|>"] + [_prose(rng, rng.randrange(1, 1500)) for _ in range(150)]
    pieces = packing.pack_documents(_docs(spark, texts).coalesce(2)).collect()
    spans, places = collections.defaultdict(list), collections.defaultdict(list)
    for p in pieces:
        spans[p.doc_id].append((p.start, p.length, p.doc_tokens))
        places[p.sequence_id].append((p.offset, p.length, p.sequence_tokens))
    assert set(spans) == set(range(len(texts)))
    for found, size in ((spans, 2), (places, None)):
        for rows in found.values():
            at = 0
            for start, length, _ in sorted(rows):
                assert start == at and length > 0
                at += length
            assert at == rows[0][2] if size else at <= rows[0][2] <= 2048
    # Sequences are padded to full length unless theirs is a power of two.
    lengths = [sum(length for _, length, _ in rows) for rows in places.values()]
    assert all(n & (n - 1) == 0 for n in lengths) and max(lengths) == packing.SEQUENCE_TOKENS
    assert spans[0] == [(0, 1, 1)]


def test_packed_ids_are_those_of_the_tokenizer(spark):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = [None, "", "a <|endoftext|> b", "<|endoftext|><|endoftext|>\n", " <|endoftext|", "don't  STOP\t\n\n 12é😀 　x", "՘ \x1c\x85a"]
    texts += ["".join(map(chr, range(lo, lo + 400))) for lo in range(0, 0xD000, 4000)]
    got = {p.doc_id: (p.length, p.ids_crc32) for p in packing.pack_documents(_docs(spark, texts).repartition(len(texts), "doc_id")).collect() if p.length == p.doc_tokens}
    assert len(got) > 5
    for doc, found in got.items():
        ids = [*tokenizer.encode(texts[doc] or "", add_special_tokens=False).ids, packing.END_OF_DOCUMENT]
        assert found == (len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))


def test_random_token_sizes_keep_every_token(spark):
    rng = np.random.default_rng(4)
    packer = packing.SequencePacker(capacity=64, open_limit=10)
    sizes = rng.integers(1, 150, 500)
    for k, size in enumerate(sizes):
        packer.add(k, np.arange(size, dtype="<u4"))
    packer.finish()
    back = collections.defaultdict(list)
    for sequence in packer.done:
        assert sum(len(ids) for _, _, ids in sequence) <= 64
        for doc, start, ids in sequence:
            assert ids[0] == start
            back[doc] += ids.tolist()
    assert all(sorted(back[k]) == list(range(size)) for k, size in enumerate(sizes))


def test_shards_are_even_and_move_little(spark):
    names = tuple(f"s{i}" for i in range(20))
    before, after = sharding.slot_owners(names), sharding.slot_owners(names[:-1])
    counts = collections.Counter(before)
    assert max(counts.values()) - min(counts.values()) <= 1
    assert sum(a != b for a, b in zip(before, after)) < 0.15 * len(before)
    rows = sharding.assign_shards(spark.createDataFrame([(1, "old"), (1, "old"), (None, None)], "k long, shard string"), "k", names).collect()
    assert len(rows) == 3 and rows[0].shard == rows[1].shard and all(r.shard in names for r in rows)


def test_secrets_at_code_point_positions(spark):
    key = "Zk9Q3vXw7LpT2mRb8NcY5hJd"
    texts = [None, "", "😀 api-key: x, API_KEY='abcDEF12'", f"é token = {'0a' * 20} AKIA{'Q7' * 10}", f"see {key} there", "secret: abc",
             "internationalization-of-configuration"]
    docs = _docs(spark, texts)
    ordinary = [(w, False) for w in ["configuration", "international", "organization", "understanding", "see", "there", "of-the-token"] * 30]
    drawn = [(hashlib.sha256(str(i).encode()).hexdigest(), True) for i in range(40)]
    rng = random.Random(2)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    drawn += [("".join(rng.choices(letters, k=40)), True) for _ in range(200)]
    found = {r.doc_id: [(s.kind, texts[r.doc_id][s.start:s.end]) for s in r.secrets] for r in secrets.find_secrets(
        docs, spark.createDataFrame(ordinary + drawn, "token string, is_secret boolean")).collect()}
    assert found[0] == found[1] == found[5] == found[6] == []
    assert found[2] == [("assign", "API_KEY='abcDEF12")]
    assert found[3] == [("assign", "token = " + "0a" * 20), ("hex", "0a" * 20), ("access", "AKIA" + "Q7" * 10)]
    assert found[4] == [("random", key)]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_learned_strings_tell_random_keys_from_paths_and_names(spark, root, scale):
    docs = spark.read.parquet(f"{root}/{scale}/documents.parquet").select("doc_id", "text")
    ordinary = ["usr/local/lib/python/site-packages", "docs/en/latest/reference/configuration/index", "2021-03-04-2021-03-05-2021", "=" * 24,
                "getUserAccountConfigurationManager", "MAXIMUM_CONNECTION_RETRY_COUNT", "image-2023-11-05-1200x800-final", "00000000000000000000",
                "org/apache/commons/lang3/StringUtils", "test_user_can_log_in_with_2_factors"]
    rng = random.Random(9)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    keys = ["".join(rng.choices(letters + extra, k=rng.randrange(24, 45))) for extra in ("", "+/") for _ in range(100)]
    asked = _docs(spark, [f"see {token} there" for token in ordinary + keys])
    found = {r.doc_id for r in secrets.find_secrets(asked, secrets.labelled_strings(docs)).collect() if any(s.kind == "random" for s in r.secrets)}
    assert not [ordinary[k] for k in found if k < len(ordinary)]
    assert len(found) >= 0.9 * len(keys)


def test_url_verdicts_reach_aliases(spark):
    link = '<link rel="canonical" href="{}">'
    pages = [(1, "https://WWW.Example.org/en/12?x", None), (2, "http://a.net/p", link.format("https://shop.com/de/1")), (3, "https://shop.com/de/1", ""),
             (4, "http://b.net/q", '<meta http-equiv="refresh" content="0; url=http://c.org/z">'), (5, "http://c.net/", None), (6, None, None), (7, "no address", ""),
             (8, "http://m.a.net/p/#top", None)]
    rows = url_filter.judge_pages(spark.createDataFrame(pages, "page_id long, url string, html string"),
                                  redirects=spark.createDataFrame([("http://c.net/", "http://a.net/p")], "source string, target string")).collect()
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in rows}
    assert got[1] == ("www.example.org", "/en/12", "example.org/en/1", "block")
    assert got[3][2:] == ("com/de/", "block") and got[4][2:] == (None, "allow")
    assert [got[k][3] for k in (2, 5, 8)] == ["block"] * 3
    assert got[6] == got[7] == ("", "", None, "allow")


def test_url_verdicts_follow_relative_links(spark):
    canonical, refresh = '<link rel="canonical" href="{}">', """<meta http-equiv="refresh" content="0; url='{}'">"""
    pages = [(1, "http://a.net/x", canonical.format("//shop.com/de/1")), (2, "http://shop.com/old", refresh.format("/de/2")),
             (3, "http://shop.com/de-index/p", canonical.format("./q")), (4, "http://shop.com/de-index/q", refresh.format("https://shop.com/de/3")),
             (5, "http://b.net/x", canonical.format("#top")), (6, "http://b.net/y", canonical.format("mailto:a@b.net")), (7, "no address", canonical.format("/de/1"))]
    pages += [(10 + k, f"https://shop.com/de/{k}", None) for k in (1, 2, 3)]
    rows = url_filter.judge_pages(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {r.page_id for r in rows if r.verdict == "block"} == {1, 2, 3, 4, 11, 12, 13}


def test_classifiers_learn_from_labels_and_score_odd_rows(spark):
    rng = random.Random(1)
    texts, marks = [None, ""], [(0, 1, 0), (1, 1, 0)]
    for i in range(2, 300):
        bad, junk = i % 5 == 0, i % 4 == 0
        text = _prose(rng, 80) + (" you ʜorrid grumblewort" if bad else "") + (" " + "BUY!! " * 60 if junk else "")
        texts.append(text)
        marks.append((i, int(not junk), int(bad)))
    docs, labels = _docs(spark, texts), spark.createDataFrame(marks, "doc_id long, quality int, toxic int")
    toxic = {r.doc_id: r.score for r in toxicity.toxicity_scores(docs, labels).collect()}
    good = {r.doc_id: r.score for r in quality.quality_scores(docs, labels).collect()}
    assert all((toxic[i] >= 0.5) == bool(t) and (good[i] >= 0.3) == bool(q) for i, q, t in marks[2:])
    assert all(0 <= s[i] <= 1 for s in (toxic, good) for i in (0, 1))
    none = labels.limit(0)
    assert {r.score for r in toxicity.toxicity_scores(docs, none).collect()} == {0.0}
    assert {r.score for r in quality.quality_scores(docs, none).collect()} == {1.0}
    assert toxicity.drop_toxic(docs, labels).columns == docs.columns
