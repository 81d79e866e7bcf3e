"""Build an interleaved token stream from raw documents: filter, deduplicate, mix, tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory and ``docs``
is the previous stage's output. Every stage except the last preserves its input columns,
including any extra ones. Empty input produces empty output.

Usage: ``python corpus_pipeline.py CORPUS OUTPUT``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.llm import (
    mixing,
    quality_rules,
    similarity_join,
    substring_dedup,
    tokenization,
)
from lectern.llm.batches import quoted
from lectern.llm.queries import read_table
from lectern.session import start_session
from lectern.sources.files import Folder
from lectern.sources.scratch import new_folder, scratch_scope


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base quality rule or a rule learned from the labels.

    Null and empty texts are dropped. Duplicate rows are either all kept or all dropped.
    """
    rules = quality_rules.learn_rules(docs, read_table(spark, sf_dir, "labels"))
    return _unpack_columns(
        quality_rules.apply_rules(_pack_columns(docs), rules).filter("kept"), docs
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates.

    Null ids sort last, and duplicate rows are reduced to one. Null texts and texts with no words
    are kept.
    """
    return similarity_join.keep_one_per_class(docs)


def cut_repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove substrings that also occur in earlier documents, and recompute ``n_chars``.

    Documents left blank by the removal are dropped. Rows with nothing to remove, including null
    and empty texts, are returned unchanged.
    """
    deduped = substring_dedup.deduplicate_substrings(_pack_columns(docs))
    is_unchanged = F.col("n_removed_words") == 0
    n_chars = F.when(is_unchanged, F.col("others.n_chars")).otherwise(F.length("text"))
    updated = deduped.withColumn(
        "others", F.col("others").withField("n_chars", n_chars)
    )
    return _unpack_columns(
        updated.filter(is_unchanged | F.col("text").rlike(r"\S")), docs
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample overrepresented sources, and interleave all sources proportionally.

    Sampling is without replacement, so it does not reintroduce duplicates. A null source is
    treated as its own source, and duplicate rows and null ids get no special handling.
    Each output file is a contiguous slice of the mixture, so it preserves the source proportions.
    """
    return mixing.build_mixture(docs, mixing.temperature_recipe(docs, max_epochs=1))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with token ids, verified by decoding. Null and empty texts have no tokens.

    ``mixture_position`` numbers the rows in the order in which ``docs`` was written. Reading the
    result in that order reproduces the interleaving from the mixing stage.
    """
    ordered = mixing.read_with_row_numbers(docs)
    return tokenization.encode(ordered, tokenization.load_model(), verify=True).drop(
        "text"
    )


STAGES = [
    ("quality_rules", filter_by_rules),
    ("near_duplicates", drop_near_duplicates),
    ("substring_dedup", cut_repeated_text),
    ("source_mixing", mix_sources),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory."""
    return prepare_corpus(spark, sf_dir, new_folder(spark, "corpus"))


def prepare_corpus(spark: SparkSession, corpus: str, output: str) -> DataFrame:
    """Write each stage's result to ``<output>/<stage name>``, and return the final result.

    A stage's directory is published only once complete, and the stage is skipped if it exists.
    An interrupted job therefore resumes where it stopped; a changed corpus needs a new ``output``.
    """
    docs = read_table(spark, corpus, "documents")
    output_dir = Folder(spark, output)
    for name, stage in STAGES:
        if not output_dir.has(name):
            with scratch_scope(spark):
                output_dir.publish(name, stage(spark, docs, corpus).write.parquet)
        docs = spark.read.parquet(f"{output_dir.path}/{name}")
    return docs


def main(argv: list[str] | None = None) -> None:
    """Prepare a corpus, and print the document count after each stage."""
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, mix and tokenize a corpus."
    )
    parser.add_argument(
        "corpus", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="folder for the result of each stage")
    args = parser.parse_args(argv)
    spark = start_session("corpus-pipeline")
    prepare_corpus(spark, args.corpus, args.output)
    print("documents", read_table(spark, args.corpus, "documents").count())
    for name, _ in STAGES:
        print(name, spark.read.parquet(f"{args.output}/{name}").count())


def _pack_columns(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text`` and a struct of all non-text columns to avoid name collisions."""
    other_columns = F.struct(*map(quoted, docs.drop("text").columns))
    return docs.select("doc_id", "text", other_columns.alias("others"))


def _unpack_columns(packed: DataFrame, docs: DataFrame) -> DataFrame:
    return packed.select("text", "others.*").select(*map(quoted, docs.columns))


if __name__ == "__main__":
    main()
