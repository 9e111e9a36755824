"""Tests that task code can be unpickled on executors without the package installed."""

import subprocess
import sys

from pyspark import cloudpickle

from orderlake.llm import (
    decontamination,
    embedding_duplicates,
    katz,
    near_duplicates,
    token_store,
    toxicity,
    vocabulary,
)


def test_task_code_unpickles_without_package_installed():
    tasks = [
        decontamination._ContaminationScanner,
        (embedding_duplicates._decode, embedding_duplicates._verify_tile),
        (
            vocabulary._tokenize_blocks,
            vocabulary._map_to_global_ids,
            katz.ShardLayout,
            katz.Estimator,
            katz._score_baseline,
        ),
        (
            katz._emit_ngrams,
            katz._count_shard,
            katz._estimate_shard,
            katz._emit_tokens,
            katz._score_shard,
        ),
        (
            near_duplicates.SimilarityConfig,
            near_duplicates._compute_sketches,
            near_duplicates._verify_candidates,
        ),
        (token_store.TextEncoder, token_store._encode, token_store._decode),
        (toxicity.ToxicityModel, toxicity._encode, toxicity._counterfactual_penalty),
    ]
    unpickle_script = "import pickle, sys; sys.modules['orderlake'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", unpickle_script],
        input=cloudpickle.dumps(tasks),
        check=True,
    )
