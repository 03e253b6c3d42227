"""From raw documents to a deduplicated, mixed and tokenised training corpus.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the output of the previous stage and
``sf_dir`` is the input table directory. All stages but the last pass through the columns of
``docs``, including any extra ones. Empty input produces empty output in every stage. Texts are
never truncated, and null ids sort last. Duplicate rows are processed identically, except that the
deduplication stage keeps only one of them.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT
"""

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passagework.llm.frames import use_small_batches
from passagework.llm.language import identify_language, train_language_model
from passagework.llm.mixing import cyclic_weights, mix_sources
from passagework.llm.near_duplicates import BottomKSettings, drop_near_duplicates
from passagework.llm.paragraphs import LshSettings
from passagework.llm.substrings import remove_repeats
from passagework.llm.tokenizing import Tokenizer
from passagework.llm.vocabulary import Vocabulary
from passagework.session import get_cluster_session
from passagework.sources.filesystem import escape_glob
from passagework.sources.scratch import Scratch, workspace


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a language classifier trained on the corpus's ``lang`` labels.

    Null texts and texts without letters are dropped. A null ``lang`` alone does not drop a row.
    """
    use_small_batches(spark)
    classified_df = identify_language(
        _pack_row_with_inputs(docs, "text"), train_language_model(docs)
    )
    return classified_df.filter(~F.col("rejected")).select("row.*")


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates at 0.8 similarity, keeping the smallest id and rows without words."""
    use_small_batches(spark)
    return drop_near_duplicates(docs, BottomKSettings(threshold=0.8))


def remove_repeated_substrings(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50+ words found in an earlier document, and drop documents left empty.

    ``n_chars`` is recomputed for modified rows. Null texts and texts without repeats are unchanged.
    """
    use_small_batches(spark)
    deduped_df = remove_repeats(
        _pack_row_with_inputs(docs, "doc_id", "text"),
        LshSettings(min_words=50, threshold=0.8),
    )
    is_modified = F.col("removed_words") > 0
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length = F.when(is_modified, F.length("text")).otherwise(F.col("row.n_chars"))
        row = row.withField("n_chars", length)
    return (
        deduped_df.filter(~is_modified | (F.col("text") != ""))
        .select(row.alias("row"))
        .select("row.*")
    )


def resample_by_source_weight(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample to 150% of the input word count, with source weights cycling through 5, 2, 1.

    Each document is emitted at most twice, and copies keep their ``doc_id``. Null sources sort last.
    """
    packed_df = _pack_row_with_inputs(docs, "doc_id", "text", "source")
    return mix_sources(
        packed_df, cyclic_weights(5, 2, 1), total=1.5, max_rate=2
    ).select("row.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``n_tokens`` and a round-trip check flag.

    A null text has no tokens.
    """
    use_small_batches(spark)
    return Tokenizer(spark, Vocabulary.read()).encode_checked(docs).drop("text")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language_id", filter_by_language),
    ("near_dedup", deduplicate_documents),
    ("substring_dedup", remove_repeated_substrings),
    ("source_mixing", resample_by_source_weight),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materialising each result to shared storage."""
    docs = spark.read.parquet(escape_glob(f"{sf_dir}/documents.parquet"))
    previous_scratch = None
    for _, stage_fn in STAGES:
        scratch = Scratch(spark)
        with workspace():
            docs = scratch.stage(stage_fn(spark, docs, sf_dir))
        if previous_scratch:
            previous_scratch.close()
        previous_scratch = scratch
    return docs


def _pack_row_with_inputs(docs: DataFrame, *input_cols: str) -> DataFrame:
    """Select the inputs plus a ``row`` struct that protects all columns from being overwritten."""
    return docs.select(*input_cols, F.struct("*").alias("row"))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the tokenised corpus")
    arguments = parser.parse_args()
    run(get_cluster_session(), arguments.tables).write.parquet(arguments.output)
