"""End-to-end pipeline tests on documents with injected defects."""

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.building import files_under
from tests.llm import plainly
from tests.llm.writing import collect_by_id, documents, generate_prose
from tests.stopping import InjectedFailure, fail_when


def test_stages_remove_defects_and_failed_run_resumes(spark, vocabulary, tmp_path, out):
    clean = {n: generate_prose(n) for n in range(40)} | {40: generate_prose(40, 3000)}
    near_duplicate = f"{clean[40]} Lo."
    passage = clean[2][100:450]
    assert (
        plainly.fingerprint(near_duplicate) ^ plainly.fingerprint(clean[40])
    ).bit_count() <= 3
    defective = {
        100: "too short",
        101: clean[1].replace(" ", "\n"),
        102: near_duplicate,
        103: f"{generate_prose(103)}({passage}){generate_prose(104)}",
    }
    docs_df = documents(spark, clean | defective).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))

    with fail_when(corpus_pipeline, "piece_report"), pytest.raises(InjectedFailure):
        corpus_pipeline.run(spark, str(tmp_path), out)
    files_before_resume = files_under(f"{out}/quality_rules")
    pieces = corpus_pipeline.run(spark, str(tmp_path), out).orderBy("start").toPandas()
    assert files_under(f"{out}/quality_rules") == files_before_resume

    for stage_number, (name, _) in enumerate(corpus_pipeline.STAGES[:4], 1):
        stage_df = spark.read.parquet(f"{out}/{name}/attempt-1")
        assert stage_df.dtypes == docs_df.dtypes
        assert collect_by_id(stage_df, "text").keys() == {
            *clean,
            *list(defective)[min(stage_number, 3) :],
        }
    expected = clean | {103: f"{generate_prose(103)}(){generate_prose(104)}"}
    assert collect_by_id(stage_df, "n_chars") == {
        n: len(text) for n, text in expected.items()
    }
    packed = {
        n: np.frombuffer(b"".join(doc_pieces.ids), "<u4")
        for n, doc_pieces in pieces.groupby("doc_id")
    }
    assert {
        n: vocabulary.decode(ids[:-1].tobytes()) for n, ids in packed.items()
    } == expected


@pytest.mark.parametrize(
    ("stage", "operator"),
    [
        ("quality_rules", "apply_quality_rules"),
        ("suffix_array_dedup", "remove_repeated_spans"),
        ("packing", "piece_report"),
    ],
)
def test_large_stage_triggers_jvm_gc_before_running(spark, stage, operator):
    buffer = spark._jvm.java.lang.StringBuilder(1 << 20)
    weak_ref = spark._jvm.java.lang.ref.WeakReference(buffer)
    buffer._gateway_client.garbage_collect_object(buffer._target_id, enqueue=False)
    with fail_when(corpus_pipeline, operator), pytest.raises(InjectedFailure):
        dict(corpus_pipeline.STAGES)[stage](spark, spark.range(0), "")
    assert weak_ref.get() is None
