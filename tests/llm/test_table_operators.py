"""Vectors, archives, mixes, shards and preference pairs on small, hand-made rows."""

from __future__ import annotations

import hashlib
import math
from collections import Counter

import numpy as np
import pytest

from shopsight.llm import cap_join, graph, mixing, preferences, sharding, warc


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3), (101, 100)]
    found = dict(map(tuple, graph.components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {i: 0 for i in range(21)} | {i: 100 for i in range(100, 130)}


def test_linked_vectors_match_brute_force(spark):
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((12, 32))
    rows = []
    for i in range(300):
        v = centres[i % 12] + rng.standard_normal(32) * rng.choice([0.05, 0.15, 1.0])
        rows.append((i, v.tolist(), i % 2))
    odd = [None, [], [0.0] * 32, [float("nan")] + [1.0] * 31, [None] + [1.0] * 31, [float("inf")] * 32]
    rows += [(1000 + i, v, 0) for i, v in enumerate(odd)] + [(2000, rows[0][1], None)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: r for r in cap_join.linked_vectors(df).collect()}
    unit = np.array([r[1] for r in rows[:300]])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.98) & (np.arange(300)[:, None] % 2 == np.arange(300)[None, :] % 2)
    group = np.arange(300)
    for _ in range(300):
        group = np.where(linked, group[None, :], 999).min(axis=1)
    assert [got[i].n_links for i in range(300)] == (linked.sum(axis=1) - 1).tolist()
    assert [got[i].component_id for i in range(300)] == group.tolist()
    assert all(got[i].n_links == 0 and got[i].kept for i in got if i >= 1000)
    assert len(got) == len(rows)


@pytest.mark.parametrize("size", [2, 8, 64])
@pytest.mark.parametrize("vectors", [1_000, 1_000_000, 100_000_000])
def test_close_vectors_share_filters_in_tables_of_any_length(size, vectors):
    rng = np.random.default_rng(2)
    one, turn = rng.standard_normal((2, 1000, size))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    turn -= (turn * one).sum(axis=1, keepdims=True) * one
    other = 0.98 * one + math.sqrt(1 - 0.98**2) * turn / np.linalg.norm(turn, axis=1, keepdims=True)
    words = cap_join.code_words(vectors)
    found, close = cap_join.decoded(one, words), cap_join.decoded(other, words)
    assert found.shape[1] == (16 if size == 2 else cap_join.FILTERS)
    assert np.mean([len(np.intersect1d(a, b)) > 0 for a, b in zip(found, close, strict=True)]) >= 0.99
    assert (cap_join.decoded(one[:1], words) == found[:1]).mean() > 0.9


def test_archive_round_trip(spark, tmp_path):
    long = "<p>same</p>" * 100
    rows = [(1, "http://a/", long), (2, None, long), (3, "http://c/", long), (4, "http://d/", None), (5, "http://e/", "é"), (6, "http://f/", "é")]
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    warc.write_archive(df, str(tmp_path / "archive"))
    got = {r.page_id: r for r in warc.read_archive(spark, str(tmp_path / "archive")).collect()}
    for page_id, url, html in rows:
        body = (html or "").encode()
        assert got[page_id].payload_digest == hashlib.sha1(body).hexdigest()
        assert got[page_id].payload_bytes == len(body)
        assert got[page_id].url == (url or "")
        assert got[page_id].refers_to == (3 if page_id in (1, 2) else None)
        assert got[page_id].payload == (None if page_id in (1, 2) else body)


def test_archive_keeps_large_and_missing_ids(spark, tmp_path):
    long, big = "<p>same</p>" * 100, (1 << 60) + 3
    rows = [(big, "http://a/", long), (big - 1, "http://b/", long), (None, "http://c/", long), (None, None, None), (5, "http://d/", "x"), (5, "http://d/", "x")]
    warc.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), str(tmp_path / "archive"))
    read = warc.read_archive(spark, str(tmp_path / "archive")).collect()
    got = Counter((r.page_id, r.record_type, r.refers_to, r.payload_bytes) for r in read)
    assert got == Counter(
        [(big, "response", None, 1100), (big - 1, "revisit", big, 1100), (None, "response", None, 1100), (None, "response", None, 0)]
        + [(5, "response", None, 1)] * 2
    )


@pytest.mark.parametrize("weights", [[0.61, 0.3, 0.08, 0.01], [0.5] + [0.5 / 600] * 600, [0.203] + [0.797 / 19] * 19])
def test_schedule_stays_within_one_block(weights):
    target = np.array(weights) / sum(weights)
    blocks = [math.ceil(5000 * w) for w in target]
    done = np.zeros(len(weights), dtype=int)
    for slot, (source, block) in enumerate(mixing.schedule(weights, blocks)):
        assert block == done[source]
        done[source] += 1
        assert (abs(done - target * (slot + 1)) < 1 + 1e-9).all()
    assert (done >= blocks).all()


def test_mix_of_many_sources_keeps_weights(spark):
    rows = [(i, i % 600 if i % 2 else -1) for i in range(6000)]
    df = spark.createDataFrame(rows, "id long, source long")
    weights = {-1: 0.5} | {s: 0.5 / 300 for s in range(1, 600, 2)}
    mix = mixing.mixed_sources(df, "id", weights=weights, block_rows=2).toPandas()
    assert set(mix.id) == set(range(6000))
    assert abs((mix.source == -1).sum() - len(mix) / 2) <= 2


def test_mix_keeps_every_row_and_meets_weights(spark):
    rows = [(i, "big" if i % 4 else ("small" if i % 8 else None), i) for i in range(4000)]
    df = spark.createDataFrame(rows, "id long, source string, other long")
    mix = mixing.mixed_sources(df, "id", weights={"big": 0.5, "small": 0.3, None: 0.2}).toPandas()
    assert set(mix.id) == set(range(4000))
    assert (mix.groupby("id").epoch.nunique() == mix.groupby("id").size()).all()
    start = mix.sort_values("position").head(2000)
    assert abs((start.source == "big").mean() - 0.5) < 0.02
    assert mix.position.is_unique
    assert mixing.mixed_sources(df.limit(0), "id").count() == 0
    with pytest.raises(ValueError):
        mixing.mixed_sources(df.withColumnRenamed("other", "block"), "id")


def test_shards_hold_every_row_once(spark, tmp_path):
    rows = [(i % 990, None if i % 50 == 0 else "text " * (i % 7), {"a": i}) for i in range(1000)]
    df = spark.createDataFrame(rows, "doc_id long, text string, extra map<string,int>")
    got = sharding.write_shuffled_shards(df, str(tmp_path / "shards"), "doc_id", "text", 4, bucket_bytes=1000).toPandas()
    assert Counter(got.doc_id) == Counter(r[0] for r in rows)
    for _, shard in got.groupby("shard"):
        assert sorted(shard.slot) == list(range(len(shard)))
    with pytest.raises(ValueError):
        sharding.write_shuffled_shards(df.withColumn("place", df.doc_id), str(tmp_path / "taken"), "doc_id", "text")
    grown = df.select("doc_id", sharding.shard_of(df.doc_id, 4).alias("a"), sharding.shard_of(df.doc_id, 5).alias("b"))
    assert grown.filter("a != b and b != 4").count() == 0
    assert math.isclose(grown.filter("b = 4").count() / 1000, 0.2, abs_tol=0.05)


def test_preference_pairs_share_the_longest_prefix(spark):
    # Chat turns made up for this test.
    schema = "pair_id long, turn int, role string, text string"
    start = [(1, 0, "user", "Hi"), (1, 1, "assistant", "Hello"), (1, 2, "user", "Why?")]
    chosen = start + [(1, 3, "assistant", "Because."), (2, 0, "user", "A"), (3, 0, None, None), (None, 0, "user", "x")]
    rejected = start + [(1, 3, "assistant", "No."), (1, 4, "user", "?"), (2, 0, "user", "B"), (3, 0, None, None), (4, 0, "user", "x")]
    found = preferences.preference_pairs(spark.createDataFrame(chosen, schema), spark.createDataFrame(rejected, schema))
    got = {r.pair_id: r for r in found.collect()}
    assert set(got) == {1, 2, 3}
    assert got[1].n_prompt_turns == 3 and got[1].prompt.endswith("<|user|>\nWhy?\n<|end|>\n")
    span = got[1].rejected_loss_spans
    assert [got[1].rejected[s.start : s.end] for s in span] == ["No.\n<|end|>\n"]
    assert got[2].prompt == "" and not got[2].is_tie
    assert got[3].is_tie and got[3].chosen == ""
