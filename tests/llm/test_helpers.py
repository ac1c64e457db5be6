import re
from contextlib import ExitStack

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from thermcast.llm.packs import pack, unpack
from thermcast.llm.tokens import NON_WHITESPACE_CLASSES, tokenize
from thermcast.llm.workspace import Workspace, checkpoint_result, step_settings
from thermcast.sources.folders import Directory


@given(st.lists(st.lists(st.integers(0, 300) | st.integers(0, 2**63 - 1))))
@settings(deadline=None)
def test_pack_round_trips_per_row_and_per_batch(int_lists):
    values = [value for int_list in int_lists for value in int_list]
    packed = pack(
        np.array(values, np.int64), np.array(list(map(len, int_lists)), np.int64)
    )
    assert unpack(packed).tolist() == values
    assert [
        unpack(packed.slice(i, 1)).tolist() for i in range(len(int_lists))
    ] == int_lists


@given(st.lists(st.none() | st.text("aaaaaaaA\0é \x0b\xa0", max_size=60)))
@settings(deadline=None)
def test_token_hashes_match_iff_tokens_are_equal(texts):
    tokens = tokenize(
        pa.array(["skipped", *texts], pa.string())[1:],
        NON_WHITESPACE_CLASSES,
        lower=True,
    )
    words = [
        re.findall(r"[^ \t-\r]+", (text or "").replace("A", "a")) for text in texts
    ]
    assert tokens.per_text.tolist() == list(map(len, words))
    pairs = set(zip(sum(words, []), tokens.hashes(), strict=True))
    assert len(pairs) == len(dict(pairs)) == len(set(tokens.hashes()))


def test_workspace_cleanup_keeps_checkpointed_results_and_restores_conf(spark):
    original_value = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
    with pytest.raises(KeyError), Workspace(spark) as workspace:
        workspace_dir = workspace.path().rpartition("/")[0]
        result_df = checkpoint_result(workspace.table(spark.range(3)))
        raise KeyError
    assert not Directory(spark, workspace_dir).has("") and result_df.count() == 3
    assert (
        spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == original_value
    )


def test_conf_is_restored_only_after_last_overlapping_step_exits(spark):
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    original_value = spark.conf.get(conf_key)
    first_step = ExitStack()
    first_step.enter_context(step_settings(spark))
    step_value = spark.conf.get(conf_key)
    with step_settings(spark):
        first_step.close()
        assert spark.conf.get(conf_key) == step_value != original_value
    assert spark.conf.get(conf_key) == original_value
