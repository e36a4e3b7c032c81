"""Spelling variants, URL filters and source divergence against plain versions on hand-made rows."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from shopsight.llm import divergence, spelling, urls
from shopsight.llm.urls import Rule


def plainly_lowered(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    long, short = sorted((a, b), key=len, reverse=True)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_spelling_variants_match_brute_force(spark):
    rng = random.Random(4)
    # Words made up for this test, with letters left out, doubled and exchanged.
    common = ["rendering", "Schlüssel", "élégante", "panorama", "anagrams", "managers"]
    words = [w for w in common for _ in range(rng.randint(20, 40))]
    for _ in range(400):
        w = rng.choice(common)
        for _ in range(rng.randint(1, 2)):
            i = rng.randrange(len(w))
            w = rng.choice([w[:i] + w[i + 1 :], w[:i] + w[i] + w[i:], w[:i] + rng.choice("aeÉß") + w[i + 1 :]])
        words += [w] * rng.randint(1, 7)
    rng.shuffle(words)
    rows = [(i, " 1,".join(words[i::50]), "x") for i in range(50)] + [(99, None, None), (100, "", "x"), (100, "short w", "x")]
    found = spelling.spelling_variants(spark.createDataFrame(rows, "n long, text string, word string")).collect()
    counts = Counter(re.findall("[A-Za-zÀ-ÿ]+", plainly_lowered(" ".join(r[1] or "" for r in rows))))
    counts = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    form = {}
    for w, n in counts.items():
        best = min(((-counts[v], v) for v in counts if near(v, w)), default=(0, None))
        form[w] = best[1] if -best[0] >= 5 * n else None
    assert any(form.values())

    def root(w: str) -> str:
        return root(form[w]) if form[w] else w

    want = {(w, form[w], root(w), n, sum(near(v, w) for v in counts), counts.get(form[w])) for w, n in counts.items()}
    assert {tuple(r) for r in found} == want and len(found) == len(want)
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).count() == 0


def test_chains_of_forms_end_at_the_last_word(spark):
    chain = {"letters": 1000, "lettters": 200, "letttters": 40, "lettttters": 8}
    rows = [(" ".join([w] * n),) for w, n in chain.items()]
    found = {r.word: (r.form, r.root) for r in spelling.spelling_variants(spark.createDataFrame(rows, "text string")).collect()}
    names = list(chain)
    assert found == {w: (names[i - 1] if i else None, "letters") for i, w in enumerate(names)}


RULES = [Rule("block", "net"), Rule("allow", "example.net", "/en/"), Rule("block", "Example.com".lower(), "/de/")]


def test_urls_follow_the_longest_rule_and_else_the_trees(spark):
    # Addresses made up for this test; hosts with a hyphen are those to block.
    labelled = [(f"http://{name}{i}.example.org/{i}", bool(k)) for i in range(60) for k, name in enumerate(["site", "win-cash"])]
    model = urls.fitted_model(spark.createDataFrame([*labelled, (None, None)], "url string, blocked boolean"))
    cases = {
        "http://a.net/x": ("a.net", "/x", "net/", "block"),
        "HTTP://A.Example.NET/en/1?q=/": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "http://notexample.com/de/": ("notexample.com", "/de/", None, "allow"),
        "http://example.com/de/#x": ("example.com", "/de/", "example.com/de/", "block"),
        "http://site700.example.org/9": ("site700.example.org", "/9", None, "allow"),
        "http://win-cash700.example.org/9": ("win-cash700.example.org", "/9", None, "block"),
        "x://a.net": ("a.net", "", None, None),
        "x://a.net?u=http://b.net/": ("a.net", "", None, None),
        "no scheme.net/": ("", "", None, None),
        "http://long.example.org/" + "1/" * 5000: ("long.example.org", "/" + "1/" * 5000, None, None),
        "": ("", "", None, None),
        None: ("", "", None, None),
    }
    df = spark.createDataFrame([(u, i) for i, u in enumerate(cases)] * 2, "url string, features long")
    got = urls.judged_urls(df, model, RULES).collect()
    assert len(got) == 2 * len(cases)
    for r in got:
        host, path, rule, verdict = cases[r.url]
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict in ((verdict,) if verdict else ("allow", "block"))
    with pytest.raises(ValueError):
        urls.judged_urls(df.withColumnRenamed("features", "host"), model)


def test_url_model_without_examples_allows_everything(spark):
    none = spark.createDataFrame([], "url string, blocked boolean")
    judged = urls.judged_urls(spark.createDataFrame([("http://a/",)], "url string"), urls.fitted_model(none))
    assert [(r.verdict, r.p_block) for r in judged.collect()] == [("allow", 0.0)]
    assert urls.judged_urls(none, urls.fitted_model(none)).count() == 0


def test_transducer_is_minimal_and_numbers_terms():
    terms = sorted({f"{a}{b}{c}".encode() for a in ("", "un", "re") for b in ("do", "lock", "é") for c in ("", "ing", "s")})
    built = divergence.unpacked(divergence.transducer(terms).packed())
    assert [built.ordinal(t) for t in terms] == list(range(len(terms)))
    assert [built.ordinal(t) for t in (b"", b"und", b"doings", b"zz", b"do\xff")] == [-1] * 5
    # Two states are equal if the same endings lead on from them.
    endings = {frozenset(t[len(p) :] for t in terms if t.startswith(p)) for t in terms for p in (t[:k] for k in range(len(t) + 1))}
    assert len(built.final) == len(endings)


@pytest.mark.parametrize("block_terms, cells, pass_bytes", [(50_000, 500_000, 64 << 20), (4, 20, 100)])
def test_divergence_matches_brute_force(spark, monkeypatch, block_terms, cells, pass_bytes):
    monkeypatch.setattr(divergence, "BLOCK_TERMS", block_terms)
    monkeypatch.setattr(divergence, "GRID_CELLS", cells)
    monkeypatch.setattr(divergence, "PASS_BYTES", pass_bytes)
    rng = random.Random(5)
    words = ["Ab", "ab", "über", "Über", "日本", "c", "d", "e", "rare", "f", "g"]
    rows = [
        (" ".join(rng.choices(words, weights=range(1, 12), k=rng.randint(0, 12))), rng.choice(["x", "y", None]), rng.choice(["s", "t", "u", None]), 1)
        for _ in range(200)
    ] + [(None, "z", "s", 1), ("once", "z", "t", 1), ("", "only", "one", 1)]
    found = divergence.source_divergence(spark.createDataFrame(rows, "text string, lang string, source string, value int"), 10, 3)
    held, counts = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source, _ in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", plainly_lowered(text or ""))
        held[lang or ""].update(set(terms))
        counts[lang or "", source or ""].update(terms)

    def frequencies(kept, n):
        total = sum(n[t] for t in kept)
        return {t: 1 + 10**9 * (n[t] + 5) // (total + 5 * len(kept)) for t in kept}

    want = set()
    for lang, source in counts:
        kept = [t for t, n in held[lang].items() if n >= 10]
        own = frequencies(kept, counts[lang, source])
        everywhere = frequencies(kept, sum((c for (a, _), c in counts.items() if a == lang), Counter()))
        others = {s: frequencies(kept, c) for (a, s), c in counts.items() if a == lang and s != source}
        pairs = [(sum(abs(own[t] - p[t]) for t in kept), s) for s, p in others.items()]
        terms = [(own[t] - everywhere[t], t) for t in kept if own[t] > everywhere[t] and counts[lang, source][t]]
        for part, items, most in (("pair", pairs, None), ("term", terms, 3)):
            ranked = sorted(items, key=lambda x: (-x[0], x[1].encode()))[:most]
            want |= {(lang, source, part, item, value, rank) for rank, (value, item) in enumerate(ranked, 1)}
    assert {tuple(r) for r in found.collect()} == want
    assert divergence.source_divergence(spark.createDataFrame([], "text string, lang string, source string")).count() == 0


def test_signed_words_are_not_sent_through_the_driver(spark, tmp_path, capsys):
    spark.createDataFrame([("window", 90), ("windw", 5), ("windows", 7)], "word string, n long").write.parquet(f"{tmp_path}/words")
    pairs = spelling.near_words(spark.read.parquet(f"{tmp_path}/words"))
    pairs.explain()
    assert "BroadcastHashJoin" not in capsys.readouterr().out
    assert {(r["word"], r["near"]) for r in pairs.collect()} == {
        ("window", "windw"), ("windw", "window"), ("window", "windows"), ("windows", "window")
    }
