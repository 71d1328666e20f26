"""Stage-level checkpointing for resuming long-running jobs."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, xxhash64

from holdfast.schema import ENTITIES
from holdfast.sources.store import Store
from holdfast.sources.tables import locate_table

log = logging.getLogger(__name__)


def delivery_fingerprint(spark: SparkSession, source: str) -> str:
    """Hash the paths, sizes and modification times of the raw input files without reading their contents."""
    paths = [locate_table(spark, source, entity.raw_name).path for entity in ENTITIES]
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    )
    return str(
        files_df.agg(
            F.hex(bit_xor(xxhash64("path", "length", "modificationTime")))
        ).first()[0]
    )


def _is_up_to_date(store: Store, marker: str, fingerprint: str) -> bool:
    """Return whether a stage completed for this input and none of its outputs have since been overwritten."""
    last_run = store.current(marker)
    if (
        last_run is None
        or last_run.manifest["finished_for"] != fingerprint
        or "stored" not in last_run.manifest
    ):
        return False
    output_versions = last_run.manifest["stored"]
    return all(
        (current := store.current(name)) and current.number == version
        for name, version in output_versions.items()
    )


def run_stages(
    store: Store, job: str, fingerprint: str, stages: Mapping[str, Callable[[], object]]
) -> None:
    """Run ``stages`` in order, starting from the first that is not up to date for the input ``fingerprint``.

    Each stage must write through ``store`` and depend only on the job input or the stored outputs
    of earlier stages.
    """
    can_skip = True
    for name, run_stage in stages.items():
        marker = f"stages/{job}/{name}"
        can_skip = can_skip and _is_up_to_date(store, marker, fingerprint)
        if can_skip:
            log.info("%s: %s is up to date", job, name)
            continue
        store.note(marker, finished_for=None)
        previous_versions = dict(store.written)
        run_stage()
        store.note(
            marker,
            finished_for=fingerprint,
            stored=dict(store.written.items() - previous_versions.items()),
        )
