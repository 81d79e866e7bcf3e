"""Standard queries that run each operator on a corpus, a directory of ``<table>.parquet``.

The tables are ``documents (doc_id, text, lang, source, n_chars)``, ``labels (doc_id, quality)``,
``embeddings (vec_id, embedding)`` and ``pages (page_id, url, html)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lectern.llm import (
    main_text,
    mixing,
    neighbours,
    quality_classifier,
    quality_rules,
    similarity_join,
    substring_dedup,
    tokenization,
    url_filter,
    web_archive,
)
from lectern.llm.url_filter import UrlRule
from lectern.sources.scratch import new_folder

IS_HOLDOUT = "crc32(CAST(doc_id AS string)) % 5 = 0"
SIZE_BUCKET = "floor(log2(1 + coalesce(octet_length(text), 0)))"
URL_RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)

# DuckDB reference query that computes the result of ``archived_pages`` without writing archives.
ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, url, coalesce(html, '') AS payload FROM pages
), digested AS (
    SELECT *,
           unhex(sha1(payload))::BIT::VARCHAR AS bits,
           min(page_id) OVER (PARTITION BY payload) AS original
    FROM payloads
)
SELECT page_id,
       strlen(payload) AS payload_bytes,
       array_to_string(
           ['ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[1 + ('0b' || digit)::INT]
            FOR digit IN regexp_extract_all(bits, '.{5}')],
           ''
       ) AS payload_digest,
       if(page_id > original, 'revisit', 'response') AS record_type,
       if(page_id > original, original, NULL) AS refers_to,
       url
FROM digested
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document, holding out 20% of the labels for evaluation.

    Language and source are excluded from the features to avoid penalising documents by origin.
    """
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").filter(f"NOT ({IS_HOLDOUT})")
    model = quality_classifier.fit_quality_model(docs, labels, metadata=[SIZE_BUCKET])
    return quality_classifier.score_quality(docs, model).selectExpr(
        "doc_id",
        f"{IS_HOLDOUT} AS held_out",
        "score",
        "CAST(score >= 0.3D AS int) AS predicted",
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every document against the base rule and the rules learned from the labels."""
    docs = read_table(spark, data_dir, "documents")
    rules = quality_rules.learn_rules(docs, read_table(spark, data_dir, "labels"))
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    evaluated = quality_rules.apply_rules(docs, rules)
    return evaluated.select("doc_id", *count_cols, "base_failed", "kept", "rule")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize every document, then decode it to verify a lossless round trip."""
    docs = read_table(spark, data_dir, "documents")
    encoded = tokenization.encode(docs, tokenization.load_model(), verify=True)
    return encoded.select("doc_id", "token_ids", "n_tokens", "round_trip")


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all embeddings and find the 10 nearest neighbours for each id divisible by 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    index = neighbours.build_index(embeddings)
    return neighbours.search(index, embeddings.filter("vec_id % 100 = 0"), k=10)


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove long paragraphs and passages that also appear in an earlier document."""
    docs = read_table(spark, data_dir, "documents")
    return substring_dedup.deduplicate_substrings(docs.select("doc_id", "text"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = read_table(spark, data_dir, "pages")
    extracted = main_text.extract_main_text(pages, main_text.fit_extractor(pages))
    return extracted.select("page_id", "url", "text", "n_chars")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and its number of similar documents."""
    return similarity_join.find_similar_documents(
        read_table(spark, data_dir, "documents")
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives in the shared directory and return their manifest."""
    archive_dir = new_folder(spark, "archive")
    web_archive.archive_pages(read_table(spark, data_dir, "pages"), archive_dir)
    return web_archive.read_manifest(spark, archive_dir)


def mixture_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schedule documents in a data mixture that weights each source by the square root of its size."""
    docs = read_table(spark, data_dir, "documents")
    return mixing.build_schedule(
        docs.select("doc_id", "source"), mixing.temperature_recipe(docs)
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page using ``URL_RULES``, falling back to host reputation."""
    evaluated = url_filter.filter_urls(read_table(spark, data_dir, "pages"), URL_RULES)
    return evaluated.select(
        "page_id", "host", "path", "rule", "verdict", "trust", "distrust"
    )
