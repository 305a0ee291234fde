"""The n-grams shuffled to their shards are as large as the corpus, so shuffle files must not accumulate on disk."""

import random
from pathlib import Path

from tests.costs import collect_job_metrics
from tests.llm.corpus import documents, generate_text
from tierflow.llm import language_model
from tierflow.sources.scratch import materialize


def test_scoring_cleans_up_shuffle_files_between_batches(spark, tmp_path, monkeypatch):
    rng = random.Random(4)
    # Synthetic text.
    corpus = documents(spark, [generate_text(rng, 300) for _ in range(1_000)])
    model = language_model.train(corpus.filter("doc_id < 100"), str(tmp_path / "model"))
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    shuffle_bytes, leaked_files = [], []

    def list_shuffle_files():
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).rglob("shuffle_*.data")
        }

    def materialize_spy(scores, label):
        files_before, results = list_shuffle_files(), []
        shuffle_bytes.append(
            collect_job_metrics(
                spark, lambda: results.append(materialize(scores, label))
            ).shuffled_bytes
        )
        leaked_files.extend(list_shuffle_files() - files_before)
        return results[0]

    monkeypatch.setattr(language_model, "materialize", materialize_spy)
    assert language_model.score(corpus, model).count() == 1_000
    assert not leaked_files
    assert max(shuffle_bytes) < 0.6 * sum(shuffle_bytes)
