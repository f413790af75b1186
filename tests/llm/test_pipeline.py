"""All stages of the corpus pipeline in turn, on a small folder of invented tables."""

import os
import random

import corpus_pipeline

SYLLABLES = "ba ce di fo gu la me ni po ru sa te vi wo zu".split()
BENCHMARK = "a question about the seventh moon of a planet that no telescope has ever seen from any hill"


def test_every_stage_takes_effect(spark, tmp_path):
    rng = random.Random(4)
    word = lambda: "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4)))
    texts = {k: " ".join(" ".join(word() for _ in range(9)).capitalize() + "." for _ in range(12)) for k in range(60)}
    texts |= {100 + k: f"$$$ BUY NOW !!! {k} &&& ### ;;; " * 20 for k in range(60)}
    texts |= {200: texts[5], 201: f"{BENCHMARK} {BENCHMARK}", 202: None, 203: "", 204: texts[7] + " " + " ".join(f"word{k}" for k in range(400))}
    rows = [(k, text, "en", "a", len(text or "")) for k, text in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(k, int(k < 100), 0) for k in texts if k < 200], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, BENCHMARK), (2, None)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    kept, seen = docs, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        path = str(tmp_path / name)
        stage(spark, kept, str(tmp_path)).write.parquet(path)
        kept = spark.read.parquet(path)
        assert kept.columns == docs.columns
        seen[name] = {r["doc_id"]: r["text"] for r in kept.collect()}
    assert not {100 + k for k in range(60)} & set(seen["quality"]) and set(range(60)) <= set(seen["quality"])
    assert 200 in seen["quality"] and 200 not in seen["near duplicates"]
    if 204 in seen["near duplicates"]:
        assert len(seen["repeated passages"][204]) < len(texts[204]) - len(texts[7]) // 2
    assert 201 not in seen["benchmark"] and set(range(60)) <= set(seen["benchmark"])
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r["doc_id"] for r in packed} == set(seen["benchmark"]) and os.environ["TOKENIZER_DIR"]
