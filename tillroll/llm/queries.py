"""Queries that run each corpus operator with standard parameters on a directory's ``documents`` or ``pages`` table.

Queries that can be expressed in plain SQL are followed by the equivalent DuckDB statement.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import (
    exact_dedup,
    jaccard_join,
    language_id,
    mixing,
    secret_scan,
    style_tree,
    toxicity,
    warc,
)
from tillroll.llm.lexicon import Lexicon
from tillroll.llm.packing import pack
from tillroll.llm.shingles import Similarity
from tillroll.llm.tokens import tokenize_into_pieces, vocabulary_file
from tillroll.queries.inputs import load, table_path
from tillroll.sources.scratch import materialize, scratch_path

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
# Sample half of the tokens, downweighting large sources strongly, large languages less, and large topics slightly.
MIXTURE = {
    "topic": mixing.TemperatureWeights(0.9),
    "lang": mixing.TemperatureWeights(0.7),
    "source": mixing.TemperatureWeights(0.5),
}
MIXTURE_TOKEN_SHARE = 0.5


def _is_held_out() -> Column:
    """Return a predicate for the deterministic 25% holdout set excluded from training. It is null for a null id."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def _held_out_flag() -> Column:
    return F.coalesce(_is_held_out(), F.lit(False)).alias("held_out")


def _tokenize_documents(docs_df: DataFrame, tokenizers: str | None) -> DataFrame:
    tokenizer_path = vocabulary_file("word_bpe_49k.json", tokenizers)
    chunks_df = tokenize_into_pieces(
        docs_df, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT, by_word=True
    )
    return chunks_df.withColumn("ids_crc32", F.crc32("ids"))


def pack_documents(docs_df: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Pack documents into 4096-token sequences and return each chunk's position, with ``ids`` as the last column."""
    packed_df = pack(_tokenize_documents(docs_df, tokenizers), SEQUENCE_TOKENS)
    return packed_df.select(*packed_df.drop("ids").columns, "ids")


def sample_mixture(docs_df: DataFrame) -> DataFrame:
    """Return the rows sampled according to ``MIXTURE``, unchanged. Texts are read twice to avoid shuffling them."""
    features_df = mixing.with_tokens_and_topic(
        docs_df.select("doc_id", "source", "lang", "text", F.struct("*").alias("row"))
    )
    return (
        mixing.with_mixture_sample(features_df, MIXTURE, MIXTURE_TOKEN_SHARE)
        .filter("sampled")
        .select("row.*")
    )


def train_toxicity_lexicon(docs_df: DataFrame, tables: str) -> Lexicon:
    """Train a toxicity lexicon on the ``labels`` of documents outside the holdout set."""
    return toxicity.learn_lexicon(
        docs_df, load(docs_df.sparkSession, tables, "labels").filter(~_is_held_out())
    )


def packed_sequences(
    spark: SparkSession, tables: str, tokenizers: str | None = None
) -> DataFrame:
    """Pack documents into as few training sequences as possible and return each chunk's position, without token ids."""
    return pack(
        _tokenize_documents(load(spark, tables, "documents"), tokenizers).drop("ids"),
        SEQUENCE_TOKENS,
    )


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Group documents into connected components linked by at least 85% Jaccard similarity on four-word shingles."""
    return jaccard_join.near_duplicate_groups(
        load(spark, tables, "documents"), Similarity(words=4, threshold=0.85)
    )


NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS count, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (SELECT DISTINCT * FROM worded)
), shingled AS (
    SELECT DISTINCT doc_id,
        concat_ws(' ', word, lead(word) OVER text, lead(word, 2) OVER text, lead(word, 3) OVER text) AS shingle
    FROM placed WINDOW text AS (PARTITION BY doc_id ORDER BY place) QUALIFY place <= greatest(count - 3, 1)
), sets AS (
    SELECT doc_id, count(*) AS size FROM shingled GROUP BY doc_id
), postings AS (
    FROM shingled JOIN sets USING (doc_id)
), links AS (
    SELECT a.doc_id AS a, b.doc_id AS b
    FROM postings a JOIN postings b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT d.doc_id, coalesce(sets.size, 0) AS n_shingles,
    (SELECT min(other) FROM reached WHERE doc_id = d.doc_id) AS component_id
FROM documents d LEFT JOIN sets ON d.doc_id IS NOT DISTINCT FROM sets.doc_id
"""


def archived_pages(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write all pages as WARC files to ``output`` or a scratch directory, then read them back and list the records."""
    archive_dir = output or scratch_path(spark, "archives")
    warc.write_warc(load(spark, tables, "pages"), archive_dir)
    records_df = warc.read_warc(spark, archive_dir).select(
        "record_type",
        "record_id",
        "refers_to",
        F.col("headers")[warc.PAGE_ID_HEADER.lower()].cast("long").alias("page_id"),
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
    )
    return warc.resolve_revisits(
        records_df, "page_id", "payload_bytes", "payload_digest"
    ).select(
        "page_id",
        "original.payload_bytes",
        "original.payload_digest",
        "record_type",
        F.when(F.col("record_type") == "revisit", F.col("original.page_id")).alias(
            "refers_to"
        ),
    )


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest,
        CASE WHEN payload_bytes >= 100 THEN nullif(min(page_id) OVER (PARTITION BY html), page_id) END AS refers_to
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM payloads
"""


def exact_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Group documents with identical text and mark the one with the largest id in each group as kept."""
    dedup_df = exact_dedup.find_duplicates(spark, table_path(tables, "documents"))
    return dedup_df.select(
        "doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256")
    )


EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    row_number() OVER (copies ORDER BY doc_id DESC NULLS LAST) = 1 AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""


def document_languages(
    spark: SparkSession, tables: str, tokenizers: str | None = None
) -> DataFrame:
    """Predict each document's language with a model trained on documents outside the holdout set."""
    docs_df = load(spark, tables, "documents")
    vocabulary_path = vocabulary_file("byte_bpe_multi_50k.tiktoken", tokenizers)
    model = language_id.train_language_model(
        docs_df.filter(~_is_held_out()), vocabulary_path
    )
    return language_id.with_language(docs_df, model).select(
        "doc_id", _held_out_flag(), "lang_pred", "score"
    )


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Extract the main text of every page, removing its site's boilerplate."""
    extracted_df = style_tree.with_main_text(
        load(spark, tables, "pages").select("page_id", "url", "html")
    )
    return extracted_df.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score each document's toxicity with a lexicon trained on documents outside the holdout set."""
    docs_df = load(spark, tables, "documents")
    scored_df = toxicity.with_toxicity(docs_df, train_toxicity_lexicon(docs_df, tables))
    predicted = (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted")
    return scored_df.select("doc_id", _held_out_flag(), "score", predicted)


def source_mixture(spark: SparkSession, tables: str) -> DataFrame:
    """List all documents, flagging those in a sample that rebalances sources, languages and topics."""
    features_df = mixing.with_tokens_and_topic(load(spark, tables, "documents"))
    materialized_df = materialize(
        features_df.select("doc_id", "source", "lang", "topic", "n_tokens")
    )
    return mixing.with_mixture_sample(materialized_df, MIXTURE, MIXTURE_TOKEN_SHARE)


def leaked_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Return the credential spans in each document, with counts and a digest of the pattern-based findings."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column | str) -> Column:
        spans = F.transform(
            findings,
            lambda finding: F.concat_ws(
                ":", finding["kind"], finding["start"], finding["end"]
            ),
        )
        return F.array_join(spans, ",")

    return secret_scan.with_secrets(load(spark, tables, "documents")).select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in secret_scan.PATTERN_KINDS
        ],
        F.sha2(format_spans(filter_by_kind(*secret_scan.PATTERN_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans("secrets").alias("spans"),
    )
