"""Corpus operators configured with production settings and applied to the full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from riskloom.llm import chat
from riskloom.llm.decontamination import flag_contaminated
from riskloom.llm.html_extraction import extract_main_text, fit_block_labeller
from riskloom.llm.jaccard_join import cluster_near_duplicates
from riskloom.llm.language_model import fit_language_model
from riskloom.llm.line_dedup import remove_repeated_runs
from riskloom.llm.pii import find_personal_data, redact
from riskloom.llm.sentence_pieces import encode_pieces
from riskloom.llm.tables import read_corpus_table, read_embeddings
from riskloom.llm.toxicity import ToxicityModel, fit_toxicity
from riskloom.llm.vector_search import VectorIndex


def chat_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert conversations into training examples of up to 1,024 turns, split into segments with loss flags."""
    return chat.assemble_examples(
        chat.format_turns(read_corpus_table(spark, data_dir, "conversations"))
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format each conversation, then hash the turns and the loss target text parsed back from the output.

    Hashing needs the full text in one value, so each conversation is assembled into a single example.
    """
    examples = chat.assemble_examples(chat.format_turns(turns), by_part=False)
    parsed = examples.withColumns(
        {
            "turns": chat.parse_turns(col("text")),
            "learnt": chat.extract_target_text(col("segments")),
        }
    )
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    return parsed.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("learnt").cast("long").alias("loss_chars"),
        sha2("learnt", 256).alias("loss_sha256"),
        length("text").cast("long").alias("formatted_chars"),
        "in_order",
        "complete",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize PII per document: counts and a digest of the base spans, plus all spans as ``kind:start:end``."""

    def format_spans(spans: Column | str) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(base_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    base_spans = F.filter("spans", lambda span: span["base"])
    return find_personal_data(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_spans, ("email", "ip", "card", "phone")),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def redacted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents with each PII span replaced by its type name."""
    redacted = redact(
        find_personal_data(read_corpus_table(spark, data_dir, "documents"))
    )
    return redacted.withColumn("n_chars", length("text").cast("long")).drop("spans")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and link count, using a Jaccard threshold of 0.8 on five-word shingles."""
    return cluster_near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def sampled_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each document with BPE-dropout and flag whether the token ids decode to the original text."""
    encoded = encode_pieces(read_corpus_table(spark, data_dir, "documents"))
    return encoded.select("doc_id", "token_ids", "n_tokens", "lossless")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model fit with a seventh of the corpus held out."""
    documents = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", _fold_id(7) == 2
    )
    model = fit_language_model(documents.filter(~col("held_out")))
    train_tokens = lit(model.tokens.total).cast("long").alias("train_tokens")
    return model.score(documents).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove runs of lines that occur earlier in the corpus from each document."""
    deduplicated = remove_repeated_runs(read_corpus_table(spark, data_dir, "documents"))
    return deduplicated.select("doc_id", "text", "n_runs", "n_lines_removed")


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return extract_main_text(pages, fit_block_labeller(pages)).select(
        "page_id", "url", "text", "n_chars"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbors by inner product for every twentieth embedding, excluding self-matches."""
    embeddings = read_embeddings(spark, data_dir)
    return VectorIndex.build(embeddings).search(
        embeddings.filter(col("vec_id") % 20 == 0), k=20
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a passage from a benchmark item, and identify the matching item."""
    documents, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contaminated(documents, benchmark).select(
        "doc_id", "contaminated", "n_items", "item_id", "n_matched"
    )


def toxicity_model(documents: DataFrame, data_dir: str) -> ToxicityModel:
    """Fit a toxicity model using the labels in ``data_dir``, holding out a third of the ids for evaluation."""
    labels = read_corpus_table(documents.sparkSession, data_dir, "labels")
    return fit_toxicity(documents, labels.filter(~_is_toxicity_holdout()))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and its predicted label at a threshold of 0.7."""
    documents = read_corpus_table(spark, data_dir, "documents")
    scored = toxicity_model(documents, data_dir).score(documents)
    return scored.select(
        "doc_id", _is_toxicity_holdout().alias("held_out"), "score", "predicted"
    )


def _is_toxicity_holdout() -> Column:
    return _fold_id(3) == 1


def _fold_id(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds
