"""Spark DDL schemas for the tables shared between jobs. All fields are nullable."""

METADATA = "struct<source: string, chunk_index: int, title: string, chunk_size: int>"

FILES = "path string, modified_at timestamp, content binary"

ITEMS = "path string, title string, item_index bigint, label string, text string"

LOG = (
    f"id string, chunk string, metadata {METADATA}, "
    "processed_at timestamp, processed_dt string, embeddings array<float>"
)

SNAPSHOT = (
    "id string, processed_at timestamp, processed_dt string, "
    f"chunk string, metadata {METADATA}, embeddings array<float>"
)

INDEX = f"id string, chunk string, metadata {METADATA}, embeddings array<float>"

LINES = "line_id bigint, line string"

QUESTIONS = "query_id bigint, query string"

SEARCH_REQUESTS = (
    "request_id bigint, asked_at timestamp, query string, source string, "
    "query_embedding array<float>"
)

RESULTS = "array<struct<text: string, similarity: double>>"

ANSWERS = f"processed_at string, query string, results {RESULTS}"

REJECTED_FILES = "path string, reason string, processed_at timestamp"

REJECTED_RECORDS = f"{LOG}, reason string"

REJECTED_REQUESTS = f"{SEARCH_REQUESTS}, reason string"

HITS = "query_id bigint, rank int, id string, text string, distance double"

REQUEST_HITS = "request_id bigint, rank int, id string, text string, distance double"

HOURLY_LOADS = (
    "hour_start timestamp, records bigint, characters bigint, first_chunks bigint, "
    "bad_vectors bigint"
)

RUNS = "source string, started_at timestamp, ended_at timestamp, records bigint, last_index int"
