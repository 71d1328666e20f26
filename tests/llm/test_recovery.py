"""Tests that results are unchanged when failed tasks are retried and emit their rows in a different order."""

from __future__ import annotations

from random import Random

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import length

from holdfast.llm.minhash import near_duplicates
from holdfast.llm.packing import pack_documents
from holdfast.llm.suffix_dedup import find_repeats
from holdfast.runtime import materialize
from tests.comparison import assert_same_rows
from tests.llm.texts import prose, replace_words

OPERATIONS = {
    "repeats": lambda docs_df: find_repeats(docs_df, 100),
    "near_duplicates": near_duplicates,
    "packing": lambda docs_df: pack_documents(
        docs_df.withColumn("n_tokens", length("text"))
    ),
}


@pytest.mark.parametrize("operation", OPERATIONS)
def test_results_are_deterministic_under_task_retries(documents, operation):
    def inject_task_failure(batches):
        context = TaskContext.get()
        if (
            context.partitionId() == context.stageId() % 3
            and context.attemptNumber() == 0
        ):
            raise OSError("lost")
        sort_order = "descending" if context.attemptNumber() else "ascending"
        yield from pa.Table.from_batches(list(batches)).sort_by(
            [("doc_id", sort_order)]
        ).to_batches()

    rng = Random(4)
    texts = [
        replace_words(prose(n % 9, 120), *rng.sample(range(120), n % 4))
        for n in range(90)
    ]
    docs_df = materialize(documents(*enumerate(texts)))
    assert_same_rows(
        OPERATIONS[operation](docs_df.mapInArrow(inject_task_failure, docs_df.schema)),
        OPERATIONS[operation](docs_df),
    )
