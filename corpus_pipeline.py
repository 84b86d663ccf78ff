"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. All but the last only filter rows and preserve
every column. See the operators in ``tillroll.llm`` for how edge cases are handled.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm.exact_dedup import drop_duplicates
from tillroll.llm.jaccard_join import drop_near_duplicates
from tillroll.llm.queries import sample_mixture, pack_documents, train_toxicity_lexicon
from tillroll.llm.toxicity import drop_toxic
from tillroll.queries.inputs import load
from tillroll.session import build_session
from tillroll.sources.scratch import scratch_path, scratch_scope


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a lexicon trained on the ``labels`` table. Null and empty texts are kept."""
    return drop_toxic(docs, train_toxicity_lexicon(docs, sf_dir))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the row with the largest id. Null and empty texts are treated as equal."""
    return drop_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id in each connected component.

    Documents match at 80% or more Jaccard similarity on five-word shingles. Texts with no words are kept.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half of the tokens, rebalancing sources, languages and topics. Null is a separate category."""
    return sample_mixture(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 4096-token sequences, one row per piece. A null text yields only the EOS token."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is written to shared storage and read back, so losing an executor recomputes
    at most part of one stage. A stage's intermediate tables are deleted when it finishes.
    """
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        output_path = scratch_path(spark, name)
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(output_path)
        docs = spark.read.parquet(output_path)
    return docs


def main() -> None:
    parser = ArgumentParser(description="Filter, deduplicate, mix and pack a corpus.")
    parser.add_argument(
        "tables", help="a folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new Parquet folder for the packed pieces")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
