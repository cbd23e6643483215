from __future__ import annotations

import pickle
import subprocess
import sys
from types import SimpleNamespace

from stockscope.llm.batches import batch_by_size, broadcast_with_code, batch_groups
from stockscope.llm.text_cnn import TextCnn


def test_batch_by_size_respects_limit_and_isolates_oversized_text():
    texts = [b"a" * size for size in (400, 400, 400, 5_000, 0)]
    assert [len(batch) for batch in batch_by_size(texts, 1_000)] == [2, 1, 1, 1]


def test_groups_are_not_split_across_batches():
    rows = [(key, b"a" * 400_000) for key in (1, 1, 1, 2, 3)]
    assert [list(map(len, batch)) for batch in batch_groups(rows, key_columns=1)] == [
        [3],
        [1, 1],
    ]


def test_broadcast_model_runs_without_package_installed(tmp_path):
    session = SimpleNamespace(sparkContext=SimpleNamespace(broadcast=pickle.dumps))
    worker_script = (
        "import pickle, sys; sys.modules['stockscope'] = None;"
        "print(pickle.load(sys.stdin.buffer).scores([b'text'])[0])"
    )
    payload = broadcast_with_code(session, TextCnn([], [], prior=0.5))
    assert (
        subprocess.check_output(
            [sys.executable, "-c", worker_script], input=payload
        ).strip()
        == b"0.5"
    )
