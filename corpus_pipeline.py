"""Five-stage pipeline that filters, deduplicates and tokenizes raw documents.

Each stage takes (spark, docs, sf_dir), where ``docs`` is the previous stage's output and ``sf_dir`` is the directory
containing the ``labels`` and ``benchmark`` tables. Every stage but the last returns exactly the ``documents`` columns.

Null or empty text passes every filter and produces no tokens. Rows with a null id are never treated as duplicates.
Identical rows are kept or dropped together, and empty input produces empty output.
"""

import argparse
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from riskloom import storage
from riskloom.llm.decontamination import flag_contaminated
from riskloom.llm.jaccard_join import drop_near_duplicates
from riskloom.llm.line_dedup import remove_repeated_runs
from riskloom.llm.queries import toxicity_model
from riskloom.llm.sentence_pieces import encode_pieces
from riskloom.llm.stages import run_stages
from riskloom.llm.tables import read_corpus_table
from riskloom.session import build_session

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
SOURCE_TABLES = ["documents", "labels", "benchmark"]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity classifier trained on the labelled documents."""
    return (
        toxicity_model(docs, sf_dir)
        .score(docs)
        .filter(col("predicted") == 0)
        .select(DOCUMENT_COLUMNS)
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate runs of lines, keeping the first occurrence, and drop documents left blank as a result."""
    was_edited = col("n_runs") > 0
    n_chars = when(was_edited, length("text")).otherwise(col("n_chars"))
    deduplicated_df = remove_repeated_runs(docs).filter(
        ~was_edited | col("text").rlike(r"\S")
    )
    return deduplicated_df.withColumn("n_chars", n_chars).select(DOCUMENT_COLUMNS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each group of near duplicates."""
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    flagged_df = flag_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))
    return flagged_df.filter(~col("contaminated")).select(DOCUMENT_COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and flag whether its token ids decode back to the original text."""
    return encode_pieces(docs).select(
        "doc_id", "lang", "source", "token_ids", "n_tokens", "lossless"
    )


PIPELINE_STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the pipeline on the documents in ``sf_dir``, checkpointing each stage's output to Parquet.

    Output goes to ``output_dir``, or by default to a new path under the shared directory. A rerun with the same
    ``output_dir`` and unchanged source tables resumes after the last completed stage.
    """
    return run_stages(
        spark,
        PIPELINE_STAGES,
        sf_dir,
        SOURCE_TABLES,
        output_dir or storage.new_temp_path(spark, "corpus"),
    )


def main() -> None:
    parser = argparse.ArgumentParser(description="From raw documents to token ids.")
    parser.add_argument(
        "input", help="the folder with the documents, labels and benchmark tables"
    )
    parser.add_argument(
        "output", help="the folder for the stages' results; a rerun resumes from it"
    )
    parser.add_argument(
        "--master", help="the Spark master, if spark-submit does not name one"
    )
    args = parser.parse_args()
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("riskloom").setLevel(logging.INFO)
    run(build_session(args.master), args.input, args.output)


if __name__ == "__main__":
    main()
