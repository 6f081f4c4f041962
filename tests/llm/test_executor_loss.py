"""Message-passing, iterative and row-numbering operators must return the same rows when lost stages are recomputed."""

import pytest

from millbook.llm.__main__ import QUERIES
from tests.llm.conversation_models import collect_sorted_rows
from tests.support import settings
from tests.test_executor_loss import FORCE_SHUFFLE_CONF, losing_shuffle_output


@pytest.mark.parametrize(
    "name",
    [
        *(
            "repeated_windows",
            "simhash_duplicates",
            "packing_plan",
            "embedding_duplicates",
            "repeated_bytes",
        ),
        *("shared_prefixes", "conversation_repairs"),
    ],
)
def test_result_is_unchanged_after_shuffle_output_loss(spark, data_dir, name):
    source_dir = str(data_dir / "sf0.001")
    query = QUERIES[name]
    with settings(spark, FORCE_SHUFFLE_CONF), losing_shuffle_output(spark):
        recomputed_rows = collect_sorted_rows(query(spark, source_dir))
    assert recomputed_rows == collect_sorted_rows(query(spark, source_dir))
