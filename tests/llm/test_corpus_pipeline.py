"""The stages of the corpus pipeline together, on documents with odd rows."""

from __future__ import annotations

import corpus_pipeline
from cinelake.llm import queries
from cinelake.llm.storage import stored


def test_pipeline_of_odd_documents(spark, tmp_path):
    # Made-up documents: two sources, junk lines, copies, repeated and null ids, null and empty texts.
    def prose(k):
        return ". ".join(f"Sentence {k * 31 + n} tells of word{(k * 7 + n * 13) % 997} and place{(k + n * n) % 991}" for n in range(12)) + "."

    rows = [(k, prose(k), "en", f"s{k % 2}", 1) for k in range(240)]
    rows += [(k, "$$ >> || ## \n" * 20, "en", "s0", 1) for k in range(240, 300)]
    rows += [(300 + k, prose(5), "en", "s1", 1) for k in range(40)] + [rows[7]] * 3
    rows += [(None, prose(500 + k), None, None, None) for k in range(30)] + [(7, None, None, None, None), (9, "", "en", "s0", 0)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(k, int(k < 240), 0) for k in range(300)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    docs, kept = queries.table(spark, str(tmp_path), "documents"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, str(tmp_path)), "stage")
        kept[name] = [r.text for r in docs.collect()]
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert not any(t and t.startswith("$$") for t in kept["quality"]) and len(kept["quality"]) >= 300
    assert kept["near duplicates"].count(prose(5)) == 1 and kept["near duplicates"].count(prose(7)) == 1
    assert len(kept["secrets"]) == len(kept["near duplicates"])
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert packed and max(r.offset + r.length for r in packed) <= 2048
