"""Tokens, collocations and repetitions against plain versions on small rows. All texts are made up for the test."""

from __future__ import annotations

import collections
import random
import re

import numpy as np
import tiktoken

from goldlake.llm import byte_pairs, collocations, periodic_runs

ODD = [None, "", " ", "\n", "\t\t a  b", "é" * 500, "don't I'LL", "x" * 5000, "՘\U0001E6E7a 12ab", "a\x1cb c 　", "😀 <|endoftext|> 'sure'S"]


def _docs(spark, texts):
    rows = [(i, t, -1, "x", "en") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, word int, ids string, lang string")


def test_tokens_equal_those_of_a_whole_text_encoder_and_decode_back(spark, monkeypatch):
    monkeypatch.setattr(byte_pairs, "BLOCK_CHARACTERS", 2000)
    rng = random.Random(1)
    texts = ODD + ["".join(rng.choices("ab \n\t\x1c\u3000\x85'sé1.", k=rng.randrange(400))) for _ in range(60)]
    encoder = tiktoken.Encoding("whole", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=byte_pairs.read_ranks(byte_pairs.default_ranks_path()), special_tokens={})
    docs = _docs(spark, texts)
    both = byte_pairs.decode_tokens(byte_pairs.encode_documents(docs.unionByName(docs.limit(1)))).collect()
    assert len(both) == len(texts) + 1
    for row in both:
        text = texts[row.doc_id] or ""
        assert row.ids == encoder.encode_ordinary(text) and bytes(row.decoded) == text.encode()
    assert byte_pairs.encode_documents(docs.limit(0)).count() == 0


def test_cutting_at_white_space_changes_no_tokens():
    pairs = {bytes([b]): b for b in range(256)}
    for first in b" \n\t\xa0.a":
        pairs |= {bytes([first, b]): len(pairs) + k for k, b in enumerate(range(256))}
    encoder = tiktoken.Encoding("pairs", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=pairs, special_tokens={})
    for c in map(chr, [*range(0xD800), *range(0xE000, 0x110000, 7)]):
        for text in (f"a{c} b{c}\n{c}.", f"{c} {c}\n\n {c}"):
            assert [i for word in re.split(byte_pairs.CUT_PATTERN, text) for i in encoder.encode_ordinary(word)] == encoder.encode_ordinary(text), ascii(text)


def _plain_collocations(rows, least, top):
    counts, words = collections.defaultdict(collections.Counter), collections.Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\x0a-\x0d]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            own = re.findall("[^\x20\x09]+", piece)
            words[lang] += len(own)
            counts[lang].update(tuple(own[i:i + n]) for n in range(1, 5) for i in range(len(own) - n + 1))
    out = []
    for lang, seen in counts.items():
        found = []
        for phrase, a in seen.items():
            if len(phrase) < 2 or a < least:
                continue
            inside = [f for q, f in seen.items() if f >= least and len(q) > len(phrase) and any(q[i:i + len(phrase)] == phrase for i in range(len(q)))]
            if all(100 * f < 80 * a for f in inside):
                score, cut = min((2000000 * a // (seen[phrase[:k]] + seen[phrase[k:]]), k) for k in range(1, len(phrase)))
                found.append((-score, -a, " ".join(phrase).encode(), seen[phrase[:cut]], seen[phrase[cut:]]))
        out += [(lang, k + 1, p.decode(), -a, l, r, words[lang], -s) for k, (s, a, p, l, r) in enumerate(sorted(found)[:top])]
    return sorted(out)


def test_collocations_match_a_plain_count(spark, monkeypatch):
    monkeypatch.setattr(collocations, "BLOCK_BYTES", 500)
    rng = random.Random(4)
    rows = [(None, None), ("en", ""), ("en", "...\t!"), ("", "a  B\tc d e a b")] + [("de", "immer wieder. Immer\twieder, immer  wieder")] * 9
    for _ in range(150):
        words = rng.choices(["a", "b", "c", "É", "of"], k=rng.randrange(30))
        rows.append((rng.choice(["en", None]), "".join(w + rng.choice([" ", " ", " ", "\t ", ", ", "\n"]) for w in words) + "the Red house"))
    docs = spark.createDataFrame(rows, "lang string, text string")
    got = sorted(tuple(r) for r in collocations.collocations(docs, top=40, least=6).collect())
    assert got == _plain_collocations(rows, 6, 40) and {"de", "en", "und"} <= {r[0] for r in got}
    assert collocations.collocations(docs.limit(0)).count() == 0


def _plain_runs(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            if i - start + period >= max(6, 4 * period):
                found.setdefault((start, i - start + period), period)
            i += 1
    return sorted((start, length, period) for (start, length), period in found.items())


def test_runs_and_collapsed_texts_match_a_plain_search(spark):
    rng = random.Random(6)
    texts = [None, "", "one", "la " * 3000, " a\tA a a\na a a\x0b", "é é é é é é x é é é é é é"]
    for _ in range(200):
        words = []
        for _ in range(rng.randrange(5)):
            words += rng.choices("abcd", k=rng.randrange(9)) + rng.choices("abX", k=rng.randrange(1, 9)) * rng.randrange(1, 9)
        texts.append(" ".join(words))
    docs = _docs(spark, texts)
    rows = periodic_runs.collapse_runs(docs).collect()
    assert len(rows) == len(texts)
    for row in rows:
        words = (texts[row.doc_id] or "").split()
        want = _plain_runs(words)
        dropped = {k for start, length, period in want for k in range(start + period, start + length)}
        assert [tuple(r) for r in row.runs] == want
        assert row.collapsed == " ".join(w for k, w in enumerate(words) if k not in dropped)
    report = {r.doc_id: r for r in periodic_runs.run_report(docs).collect()}
    assert report[3][1:6] == (1, 0, 3000, 1, 3_000_000) and report[0][1:6] == (0, None, None, None, None)
    assert report[5][1:6] == (2, 0, 6, 1, 6000)
    assert periodic_runs.run_report(docs.limit(0)).count() == 0


def test_runs_up_to_the_last_word_match_a_plain_search():
    rng = np.random.default_rng(1)
    for _ in range(1000):
        size = int(rng.integers(6, 90))
        words = np.resize(rng.integers(0, 3, rng.integers(1, 8)), size) + int(rng.integers(1 << 62))
        found = periodic_runs.word_runs(words.astype(np.uint64), np.array([size]))
        assert list(zip(*(c.tolist() for c in found[1:]))) == _plain_runs(words.tolist())


def test_common_extensions_in_both_directions():
    rng = np.random.default_rng(3)
    for letters in (1, 2, 4):
        words = np.concatenate([[90], rng.integers(0, letters, 400), [91]]).astype(np.uint64)
        levels = periodic_runs.grammar(words)
        a = rng.integers(1, 400, 500)
        b = a + rng.integers(1, 401 - a.max() + 200, 500)
        a, b = a[b <= 400], b[b <= 400]
        for step in (1, -1):
            want = []
            for x, y in zip(a, b):
                k = 0
                while words[x + k * step] == words[y + k * step]:
                    k += 1
                want.append(k)
            assert periodic_runs.common_extension(levels, a, b, step).tolist() == want
