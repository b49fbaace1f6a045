"""The pipeline's stages one after another, on documents with columns of awkward names. All texts are made up."""

import random

import corpus_pipeline

RNG = random.Random(4)
WORDS = ["".join(RNG.choice("abcdefghij") for _ in range(RNG.randint(2, 7))) for _ in range(300)]
EXTRA = ["mix", "toxicity", "row", "size", "text_hash"]


def prose(n: int) -> str:
    return " ".join(RNG.choice(WORDS) for _ in range(n))


def test_each_stage_does_its_work_and_keeps_the_columns(spark, tmp_path):
    item, copied = prose(40), prose(90)
    texts = {i: prose(60) for i in range(200)}
    texts |= {i: f"{prose(40)} zzqk{i % 7} {prose(10)}" for i in range(200, 260)}
    texts |= {300: copied, 301: copied, 302: f"{prose(20)} {item} {prose(20)}", 303: None, 304: ""}
    rows = [(i, t, f"s{i % 3}" if i % 5 else None, "en", len(t or ""), *[i] * len(EXTRA)) for i, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, n_chars long, " + ", ".join(f"{c} long" for c in EXTRA))
    folder = str(tmp_path)
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(200 <= i < 260)) for i in range(260) if i % 4], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    kept = {}
    current = docs
    for i, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, current, folder).write.parquet(f"{folder}/{i}")
        current = spark.read.parquet(f"{folder}/{i}")
        assert current.columns == docs.columns + (["shard", "slot"] if i == len(corpus_pipeline.STAGES) - 1 else [])
        kept[name] = {r.doc_id for r in current.collect()}
        assert all(r.mix == r.size == r.doc_id for r in current.collect())
    assert not kept["toxicity"] & set(range(200, 260)) and len(kept["toxicity"] & set(range(200))) >= 195
    assert kept["toxicity"] - kept["near copies"] == {301, 304}
    assert kept["near copies"] - kept["benchmark decontamination"] == {302}
    assert kept["shards"] == kept["source mix"] <= kept["benchmark decontamination"]
