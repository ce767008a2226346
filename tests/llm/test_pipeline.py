"""The corpus pipeline on texts made up for the test."""
import random

import corpus_pipeline


def test_stages_keep_columns_and_take_effect(spark, tmp_path):
    rng = random.Random(2)
    prose = lambda: " ".join("".join(rng.choices(["the", "re", "in", "on", "at"], k=2)) for _ in range(80))
    rows = [(k, prose(), "en", f"src{k % 4}", 0) for k in range(200)]
    rows += [(200 + k, rows[k][1], "en", "src1", 0) for k in range(20)]  # copies
    rows += [(300 + k, " | ".join(["BUY!!"] * 80), "en", "src1", 0) for k in range(40)] + [(400, None, None, None, None), (401, "...", "en", "src0", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(r[0], int(r[0] < 300), 0) for r in rows if r[0] % 2]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    left = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = corpus_pipeline.saved(stage(spark, docs, str(tmp_path)), name)
        assert out.columns == docs.columns
        docs = out
        left.append({r.doc_id for r in docs.select("doc_id").collect()})
    assert left[0] == {r[0] for r in rows} - {400, 401}
    assert left[1] == set(range(220))
    assert left[2] == set(range(200))
    # The mix holds as many words as it had to choose from; small sources repeat.
    assert left[3] < left[2] and 196 <= docs.count() <= 200
    assert corpus_pipeline.run(spark, str(tmp_path)).columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]


def test_near_duplicates_with_missing_and_repeated_ids(spark):
    rng = random.Random(4)
    text = [" ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(60)) for _ in range(6)]
    rows = [(None, text[0]), (None, text[1]), (None, text[1]), (7, text[2]), (7, text[3]), (7, text[3]),
            (None, text[4]), (9, text[4]), (8, text[4]), (7, text[5]), (6, text[5])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = corpus_pipeline.without_near_duplicates(spark, docs, "").collect()
    want = [(None, text[0]), (None, text[1]), (7, text[2]), (7, text[3]), (8, text[4]), (6, text[5])]
    assert sorted(map(tuple, left), key=str) == sorted(want, key=str)
