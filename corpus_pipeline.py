"""Five-stage pipeline that turns raw documents into token ids for training.

Each stage takes ``(spark, docs, data_dir)``. Its output is checkpointed as Parquet under the shared directory
``spark.checkpoint.dir`` and read back as the next stage's ``docs``, so losing an executor reruns only its tasks.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from starcast.llm import decontamination, language_id, mixing, simhash
from starcast.llm.documents import read_documents, read_table
from starcast.llm.queries import token_manifest
from starcast.session import build_session
from starcast.sources.scratch import new_scratch_path, scratch_scope, write_table


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that match none of the languages labelled in the corpus."""
    return language_id.filter_known_languages(
        docs, language_id.fit_language_profiles(docs)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of exact and near duplicates."""
    return simhash.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that overlap with the ``benchmark`` table in ``data_dir``."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, data_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample half of the tokens, upweighting underrepresented sources, languages and topics."""
    return mixing.sample_mixture(docs)


def write_token_ids(
    spark: SparkSession, docs: DataFrame, data_dir: str, store: str | None = None
) -> DataFrame:
    """Write the token store and return a manifest of each document's location in it."""
    return token_manifest(docs, store)


STAGES = [
    ("language_id", identify_language),
    ("simhash_dedup", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("token_ids", write_token_ids),
]


def run(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Run ``STAGES`` on the ``documents`` table in ``data_dir`` and write token ids to the new directory ``store``."""
    docs = read_documents(spark, data_dir)
    *filter_stages, (_, write_stage) = STAGES
    for name, stage in filter_stages:
        path = new_scratch_path(spark, name)
        with scratch_scope(spark):
            docs = write_table(stage(spark, docs, data_dir), path)
    return write_stage(spark, docs, data_dir, store)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn a corpus into token ids for training."
    )
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("store", help="new folder for the token ids and their manifest")
    arguments = parser.parse_args()
    run(build_session("corpus"), arguments.data_dir, arguments.store).write.parquet(
        f"{arguments.store}/manifest"
    )
