"""The whole corpus pipeline on documents made up for this test."""

from __future__ import annotations

import random

import corpus_pipeline


def test_pipeline_drops_poor_repeated_and_leaked_documents(spark, tmp_path):
    rng = random.Random(12)
    words = ["".join(rng.choice("abcdefghijklm") for _ in range(rng.randint(3, 8))) for _ in range(3000)]

    def text(n: int = 60) -> str:
        return " ".join(rng.choice(words) for _ in range(n))

    rows, labels = [], []
    for i in range(600):
        poor = i % 3 == 0
        rows.append((i, text() + (" worthless rubbish" * 3 if poor else " splendid"), "en", "big" if i % 4 else None, 1))
        labels.append((i, int(not poor), 0))
    item = text(25)
    again = text()
    planted = {
        1000: again + " splendid",
        1001: again + " splendid indeed",
        1002: text(20) + " " + item + " " + text(20) + " splendid",
        1003: text() + " worthless rubbish" * 3,
        1004: text() + " splendid",
    }
    rows += [(i, t, "en", "small", 1) for i, t in planted.items()] + [(1005, None, None, None, None), (1006, "", "", "", 0)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    out = corpus_pipeline.run(spark, str(tmp_path)).toPandas()
    kept = set(out.doc_id)
    assert {1000, 1004} <= kept and not kept & {1001, 1002, 1003}
    good = {i for i in range(600) if i % 3}
    assert len(kept & good) >= 0.97 * len(good)
    assert len(kept & (set(range(600)) - good)) <= 5
    assert all(t == dict((r[0], r[1]) for r in rows)[i] for i, t in zip(out.doc_id, out.text, strict=True))
    for _, shard in out.groupby("shard"):
        assert sorted(shard.slot) == list(range(len(shard)))
