"""From raw documents to packed training sequences: filter, deduplicate, mix and pack.

Every stage takes a SparkSession, the previous stage's output, and the data directory.
"""

import posixpath
from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from skyproof.llm import near_duplicates, queries
from skyproof.session import get_session
from skyproof.sources import storage


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier on the ``labels`` table and drop the documents it rejects."""
    labels = queries.read_corpus_table(spark, sf_dir, "labels")
    return queries.train_quality_classifier(docs, labels).keep_accepted(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each group with a five-word shingle similarity of at least 0.8."""
    return near_duplicates.drop_near_duplicates(
        docs, near_duplicates.MinMaxHashing(threshold=0.8)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share of the word count.

    A document appears once per epoch that samples it, with its original id, truncated to the
    sampled words.
    """
    mixed_df = queries.build_training_mix(docs).texts(docs)
    if "n_chars" not in mixed_df.columns:
        return mixed_df
    return mixed_df.withColumn("n_chars", length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack their pieces, ids included, into 2048-token sequences."""
    return queries.pack_training_pieces(docs)


STAGES = [
    ("quality", filter_by_quality),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each output as Parquet.

    A stage's table only becomes visible once fully written, so a rerun with the same
    ``output_dir`` resumes after the last completed stage.
    """
    base_dir = output_dir or storage.new_folder_path(spark, "corpus")
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        table_path = posixpath.join(base_dir, name)
        if not storage.exists(spark, table_path):
            storage.write_table(stage(spark, docs, sf_dir), table_path)
        docs = spark.read.parquet(table_path)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="folder with documents.parquet and labels.parquet")
    parser.add_argument("output", help="folder for the stages' tables; a rerun resumes")
    options = parser.parse_args()
    run(get_session(), options.data, options.output)


if __name__ == "__main__":
    main()
