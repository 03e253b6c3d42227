"""Check that each query returns the same rows as its DuckDB reference SQL."""

from passagework.queries import (
    answers,
    answers_sql,
    documents,
    documents_sql,
    embeddings,
    embeddings_sql,
    index,
    index_sql,
    log,
    log_sql,
    runs,
    search,
    search_sql,
    streams,
    streams_sql,
)
from tests.support import assert_same_rows, run_sql, make_result_fixture

SQL_BY_QUERY = {
    runs.ingest_parsed_items: embeddings_sql.ITEM_RECORDS,
    documents.source_paths: documents_sql.PARSED_INPUT_PATHS,
    documents.scan_documents: documents_sql.VISIBLE_DOCUMENTS,
    documents.body_text: documents_sql.BODY_TEXT,
    documents.chunk_text: documents_sql.CHUNKS,
    documents.chunk_ids: documents_sql.NUMBERED_CHUNKS,
    documents.empty_documents: documents_sql.DOCUMENTS_WITHOUT_BODY,
    documents.id_collisions: documents_sql.NAME_COLLISIONS,
    documents.label_coverage: documents_sql.TEXT_BY_LABEL,
    documents.chunk_size_sweep: documents_sql.CHUNKS_BY_SETTING,
    embeddings.embed_questions: embeddings_sql.QUESTION_VECTORS,
    embeddings.embed_changed_chunks: embeddings_sql.NEW_OR_REUSED_VECTORS,
    embeddings.reembed_index: embeddings_sql.REEMBEDDED_INDEX,
    embeddings.model_change_overlap: embeddings_sql.HIT_OVERLAP,
    log.log_append_scan: log_sql.STORED_LOG,
    log.latest_per_id: log_sql.NEWEST_RECORDS,
    log.snapshot_jsonl: log_sql.NEWEST_RECORDS,
    log.log_validate: log_sql.RULE_VIOLATIONS,
    log.log_compact: log_sql.COMPACTED_LOG,
    log.log_repair_days: log_sql.MOVES_BY_DAY,
    log.log_erase_documents: log_sql.ERASED_DOCUMENTS,
    log.publish_outputs: log_sql.PUBLISHED_BY_DAY,
    log.chunk_versions: log_sql.TEXT_VERSIONS,
    log.snapshot_diff: log_sql.CHANGES_SINCE_MARCH,
    log.daily_load_report: log_sql.DAILY_LOADS,
    index.refresh_index: index_sql.REFRESHED_INDEX,
    index.refresh_index_incremental: index_sql.INCREMENTALLY_REFRESHED_INDEX,
    index.index_rebuild_as_of: index_sql.INDEX_BEFORE_BACKFILL,
    index.index_prune_stale: index_sql.STALE_ENTRIES,
    index.index_remove_documents: index_sql.WITHDRAWN_ENTRIES,
    index.restore_index_from_snapshot: index_sql.RESTORED_INDEX,
    index.index_upsert_counts: index_sql.REFRESH_COUNTS,
    index.index_log_reconcile: index_sql.INDEX_LOG_MISMATCHES,
    index.document_coverage: index_sql.DOCUMENT_COVERAGE,
    index.index_source_report: index_sql.INDEXED_DOCUMENTS,
    search.knn_exact: search_sql.NEAREST_PASSAGES,
    search.search_cosine: search_sql.NEAREST_BY_COSINE,
    search.search_within_distance: search_sql.PASSAGES_WITHIN_RADIUS,
    search.search_each_document: search_sql.NEAREST_PER_DOCUMENT,
    search.search_top_documents: search_sql.NEAREST_DOCUMENTS,
    search.search_distinct_passages: search_sql.NEAREST_DISTINCT_TEXTS,
    search.search_diverse: search_sql.DIVERSE_PASSAGES,
    search.search_with_context: search_sql.PASSAGES_WITH_CONTEXT,
    search.knn_bulk_exact: search_sql.UNSCOPED_REQUEST_HITS,
    search.search_scoped_requests: search_sql.SCOPED_REQUEST_HITS,
    search.retrieval_quality: search_sql.RECALL_AND_RECIPROCAL_RANK,
    search.search_text_corpus: search_sql.NEAREST_HASHED_CHUNKS,
    answers.answer_questions: answers_sql.ANSWERS,
    answers.answers_load: answers_sql.PAST_RESULTS,
    answers.answer_changes: answers_sql.CHANGED_ANSWERS,
    streams.stream_index_upsert: streams_sql.STREAMED_INDEX_SQL,
    streams.stream_standing_questions: search_sql.NEAREST_PASSAGES,
    streams.stream_load_counts: streams_sql.HOURLY_LOADS_SQL,
    streams.stream_run_sessions: streams_sql.INGEST_RUNS_SQL,
}


@make_result_fixture(*SQL_BY_QUERY)
def test_query_matches_reference_sql(result, data_dir, query):
    expected = run_sql(data_dir, SQL_BY_QUERY[query])
    assert expected.num_rows > 0
    assert result.columns == expected.column_names
    assert_same_rows(result, expected)
