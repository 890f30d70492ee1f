"""Queries that run the corpus operators on full tables, with signature ``(spark, data_dir, **options) -> DataFrame``.

``data_dir`` contains ``documents`` (doc_id, text, source), ``labels`` (doc_id, toxic), ``benchmark`` (item_id, text),
``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding), each stored as ``NAME.parquet``. The ``_SQL``
constants are DuckDB reference queries for the tests, covering the results that can be expressed in SQL.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    size,
    sort_array,
)

from tickframe import filesystem
from tickframe.llm.decontamination import flag_contaminated
from tickframe.llm.html_extraction import extract_main_text
from tickframe.llm.licenses import format_labels, scan_licenses
from tickframe.llm.line_dedup import deduplicate_lines
from tickframe.llm.mixing import plan_mix
from tickframe.llm.neighbors import find_nearest_neighbors
from tickframe.llm.simhash import assign_simhash_groups
from tickframe.llm.token_files import ids_crc32, read_token_files, write_token_files
from tickframe.llm.toxicity import ToxicityModel, score_toxicity
from tickframe.llm.toxicity_training import train
from tickframe.llm.url_filter import ALLOW, BLOCK, classify_urls, build_rule_table
from tickframe.workspace import get_shared_folder

URL_RULES = {
    "org/": ALLOW,
    "example.org/es/": BLOCK,
    "example.org/en/1": BLOCK,
    "com/fr/": ALLOW,
    "com/de/": BLOCK,
}
TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(filesystem.join(data_dir, f"{name}.parquet"))


def is_held_out() -> Column:
    """Return a predicate that selects the 20% of documents held out for model evaluation."""
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model, excluding the held-out labels."""
    return train(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "labels").where(~is_held_out()),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and matched terms."""
    scored = score_toxicity(
        read_table(spark, data_dir, "documents"), train_toxicity_model(spark, data_dir)
    )
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        array_join(sort_array(array_distinct("hits.term")), ",").alias("terms"),
    )


def url_verdicts(
    spark: SparkSession, data_dir: str, blocklist: str | None = None
) -> DataFrame:
    """Allow or block each page by the longest matching rule, falling back to the blocklist's ``url`` column."""
    blocked_urls = spark.read.parquet(blocklist) if blocklist else None
    return classify_urls(
        read_table(spark, data_dir, "pages"),
        build_rule_table(spark, URL_RULES),
        blocked_urls,
    )


URL_RULES_SQL = """
    WITH rules(host, path, verdict) AS (
        VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
               ('com', '/fr/', 'allow'), ('com', '/de/', 'block')),
    parsed AS (
        SELECT page_id, coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path,
               translate(coalesce(regexp_extract(url, '://([^/?#]*)', 1), ''),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
        FROM pages)
    SELECT page_id, p.host, p.path, r.host || r.path AS rule, coalesce(verdict, 'allow') AS verdict, false AS is_listed
    FROM parsed p
    LEFT JOIN rules r ON (p.host = r.host OR ends_with(p.host, '.' || r.host)) AND starts_with(p.path, r.path)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing site boilerplate."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.withColumn("n_chars", length("text").cast("long"))


def write_and_read_tokens(
    documents: DataFrame, output: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the documents' token IDs and read them back with a per-document ``ids_crc32`` checksum.

    ``output`` defaults to a new directory under the shared folder. ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR``
    environment variable.
    """
    spark = documents.sparkSession
    output = output or filesystem.make_unique_path(get_shared_folder(spark), "tokens")
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    write_token_files(documents, output, tokenizer_path, END_ID, by_word=True)
    tokens = read_token_files(spark, output)
    return tokens.select(
        "doc_id",
        "start",
        "n_tokens",
        ids_crc32("token_ids").alias("ids_crc32"),
        "token_ids",
    )


def token_digests(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to token files and return each one's offset, token count and checksum as read back."""
    return write_and_read_tokens(
        read_table(spark, data_dir, "documents"), output, tokenizer_dir
    ).drop("token_ids")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count for a mix that cycles the weights 5, 2, 1 over the sources."""
    plan = plan_mix(read_table(spark, data_dir, "documents"))
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect licenses in each document. The base columns cover mentions of the MIT, Apache or GNU license by name."""
    scanned = scan_licenses(read_table(spark, data_dir, "documents"))
    name_matches = F.filter("matches", lambda match: match.kind == "name")
    return scanned.select(
        "doc_id",
        "n_words",
        size(name_matches).cast("long").alias("n_base"),
        array_min(name_matches.start).alias("first_word"),
        array_max(name_matches.start).alias("last_word"),
        format_labels(name_matches).alias("base_labels"),
        format_labels(col("matches")).alias("labels"),
        "score",
    )


LICENSE_NAMES_SQL = r"""
    WITH split AS (
        SELECT doc_id, regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
        FROM documents),
    placed AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split),
    named AS (
        SELECT doc_id, place, CASE
            WHEN word IN ('mit', 'apache') AND lead(word) OVER onwards = 'license' THEN word
            WHEN [word, lead(word) OVER onwards, lead(word, 2) OVER onwards] = ['general', 'public', 'license']
                THEN 'gpl' END AS license
        FROM placed WINDOW onwards AS (PARTITION BY doc_id ORDER BY place) QUALIFY license IS NOT NULL)
    SELECT doc_id, any_value(len(words)) AS n_words, count(place) AS n_base, min(place) AS first_word,
           max(place) AS last_word, coalesce(string_agg(DISTINCT license, ',' ORDER BY license), '') AS base_labels
    FROM split LEFT JOIN named USING (doc_id) GROUP BY doc_id
"""


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a passage from a benchmark item and report where it occurs."""
    return flag_contaminated(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest ID in its connected component (Hamming distance <= 4)."""
    groups = assign_simhash_groups(
        read_table(spark, data_dir, "documents"), shingle_words=4, max_distance=4
    )
    return groups.select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def embedding_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the 20 nearest neighbors of each embedding whose ID is divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbors(
        embeddings.where(col("vec_id") % 20 == 0), embeddings, k=20
    )


def texts_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without lines that are exact or near duplicates of an earlier line in the corpus."""
    return deduplicate_lines(read_table(spark, data_dir, "documents"))
