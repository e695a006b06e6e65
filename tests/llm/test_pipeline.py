"""The corpus pipeline over small tables."""

from __future__ import annotations

import corpus_pipeline

WORDS = ["lamp", "garden", "river", "paper", "window", "music", "bread", "stone", "cloud", "horse", "spoon"]


def _text(i: int) -> str:
    return " ".join(WORDS[(i * 7 + j * j * (i + 3)) % 11] + str((i * j) % 13) for j in range(30))


def test_all_stages_and_going_on_after_a_stop(spark, tmp_path, monkeypatch):
    # Made-up texts: a third are insulting, two are copies, and columns clash with inner names.
    texts = {i: _text(i) + (" you vile idiot" if i % 3 == 0 else "") for i in range(60)}
    texts |= {100: texts[1], 101: texts[2] + " indeed", 102: None, 103: ""}
    rows = [(i, t, "en", "big" if i % 5 else "small", len(t or ""), i, "p") for i, t in texts.items()]
    tables = str(tmp_path / "tables")
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, "
                                "row_number long, file_path string").repartition(3).write.parquet(
        f"{tables}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 3 == 0)) for i in range(60)],
                          "doc_id long, quality int, toxic int").write.parquet(f"{tables}/labels.parquet")

    def stopped(*_):
        raise RuntimeError("stopped for the test")

    folder, stages = str(tmp_path / "run"), corpus_pipeline.STAGES
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages[:3] + [("mixing", stopped)])
    try:
        corpus_pipeline.run(spark, tables, folder)
    except RuntimeError:
        pass
    monkeypatch.setattr(corpus_pipeline, "STAGES", [(name, stopped) for name, _ in stages[:3]] + stages[3:])
    found = corpus_pipeline.run(spark, tables, folder).collect()

    mixed = spark.read.parquet(f"{folder}/mixing-1")
    assert mixed.columns == ["doc_id", "text", "lang", "source", "n_chars", "row_number", "file_path"]
    want = {i for i in range(60) if i % 3} | {102}  # 103 has no words either and counts as a copy
    assert {r.doc_id for r in found} == want
    assert len({r.position for r in found}) == len(found)
    in_order = [r.doc_id for r in sorted(found, key=lambda r: r.position)]
    order = corpus_pipeline.mixing.mix(spark.read.parquet(f"{folder}/personal_data-1")).orderBy("position")
    assert in_order == [r[0] for r in order.select("doc.doc_id").collect()]
    assert {r.doc_id: r.decoded for r in found}[1] == texts[1]
