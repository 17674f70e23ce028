"""The corpus pipeline on made-up documents whose fate at each stage is known."""

import os
import random

import corpus_pipeline
from collocate.llm.tokens import Encoder, tokenizer_json


def test_every_stage_takes_effect(spark, tmp_path):
    rng = random.Random(12)

    def prose(n):
        return " ".join("".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(n))

    passage, answer = prose(60), prose(40)
    texts = {
        1: prose(200),
        2: "too short",
        4: prose(80) + " " + passage + " " + prose(80),
        6: "the same eight words again and again now " * 30,
        8: prose(90) + "\n" + passage + "\n" + prose(90),
        9: prose(50) + " " + answer + " " + prose(50),
        10: "<|endoftext|> " + prose(3000),
        11: None,
    }
    texts[3] = texts[1] + " changed"
    texts[5] = texts[1]
    rows = [(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(os.path.join(tmp_path, "documents.parquet"))
    spark.createDataFrame([(7, answer), (8, None)], "item_id bigint, text string").write.parquet(os.path.join(tmp_path, "benchmark.parquet"))

    packed = corpus_pipeline.run(spark, str(tmp_path)).toPandas()
    expected = {i: texts[i] for i in (1, 4, 8, 10)}
    before, after = texts[8].split(passage)
    expected[8] = f"{before.strip()} {after.strip()}"
    encoder = Encoder(tokenizer_json(), special=True)
    assert set(packed.doc_id) == set(expected)
    for doc, text in expected.items():
        assert packed[packed.doc_id == doc].length.sum() in {len(encoder.encode(t)) + 1 for t in (text, text.replace("  ", " "), before + after)}
    for _, own in packed.groupby("sequence_id"):
        own = own.sort_values("offset")
        assert own.offset.tolist() == (own.length.cumsum() - own.length).tolist() and own.length.sum() <= 1024
