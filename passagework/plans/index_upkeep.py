"""Jobs that prune, restore, migrate and compress the vector index."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passagework.models.compression import ProductQuantizer, Projection
from passagework.models.embedding import Embedder
from passagework.operators import exported_lines, withdrawals
from passagework.operators.index_reports import find_stale_entries
from passagework.operators.reembedding import reembed_entries
from passagework.operators.search import select_entry_vectors
from passagework.plans.concurrency import run_concurrently
from passagework.sources.collection import VectorIndex
from passagework.sources.scratch import Scratch, stage
from passagework.sources.stored import StoredTable

logger = logging.getLogger(__name__)


class PruneResult(NamedTuple):
    entries: DataFrame
    deleted: int
    remaining: int


def prune(index: VectorIndex, log: DataFrame) -> PruneResult:
    """Delete and report the stale trailing chunks of documents that have become shorter.

    Their records remain in the log, so a full refresh restores them. Always prune after
    refreshing.
    """
    return _delete_entries(index, find_stale_entries(index.read(), log))


def remove_documents(
    index: VectorIndex, log: DataFrame, notices: DataFrame
) -> PruneResult:
    """Delete the entries of withdrawn documents, and report their ``(id, source, withdrawn_at)``.

    ``notices`` has ``path`` and ``withdrawn_at`` columns. A document is retained if the log shows
    it was reloaded after its latest withdrawal.
    """
    withdrawn = stage(
        withdrawals.exclude_reloaded_documents(
            withdrawals.get_withdrawn_documents(notices), log
        )
    )
    return _delete_entries(
        index, withdrawals.select_withdrawn_rows(index.read(), withdrawn, "id")
    )


def _delete_entries(index: VectorIndex, entries: DataFrame) -> PruneResult:
    entries = stage(entries)
    if deleted_count := entries.count():
        index.delete(entries)
    remaining_count = index.read().count()
    logger.info(
        "pruned %s: %d deleted, %d remaining",
        index.location,
        deleted_count,
        remaining_count,
    )
    return PruneResult(entries, deleted_count, remaining_count)


def restore_index(
    lines: DataFrame, index: VectorIndex, quarantine: StoredTable
) -> None:
    """Overwrite the index with the entries in exported ``(line_id, line)`` snapshots."""
    with Scratch(index.spark) as scratch:
        parsed = scratch.stage(
            exported_lines.parse_snapshot_lines(lines, index.dimension)
        )
        run_concurrently(
            index.spark,
            lambda: quarantine.replace(exported_lines.damaged_lines(parsed)),
            lambda: index.replace(exported_lines.get_latest_snapshot_entries(parsed)),
        )


def migrate_index(
    old_index: DataFrame,
    model: Embedder,
    new_index: VectorIndex,
    quarantine: StoredTable,
) -> None:
    """Re-embed the old index's chunks into a new index. Entries with null text are quarantined."""
    new_index.require_dimension(model.dimension)
    run_concurrently(
        new_index.spark,
        lambda: quarantine.replace(old_index.filter(F.col("chunk").isNull())),
        lambda: new_index.replace(reembed_entries(old_index, model)),
    )


def store_product_codes(
    index: DataFrame,
    dimension: int,
    codebooks: StoredTable,
    codes: StoredTable,
    num_subvectors: int = 8,
) -> ProductQuantizer:
    """Fit a product quantizer, and store its codebooks and each entry's code per subvector."""
    entries = select_entry_vectors(index)
    quantizer = ProductQuantizer.fit(entries, dimension, num_subvectors)
    codebooks.replace(quantizer.to_table(index.sparkSession))
    codes.replace(quantizer.encode(entries))
    return quantizer


def reduce_vectors(
    index: DataFrame, dimension: int, num_components: int, projection_table: StoredTable
) -> DataFrame:
    """Fit and store a projection to ``num_components`` dimensions; return the projected entries."""
    entries = select_entry_vectors(index)
    projection = Projection.fit(entries, dimension, num_components)
    projection_table.replace(projection.to_table(index.sparkSession))
    return projection.project(entries)
