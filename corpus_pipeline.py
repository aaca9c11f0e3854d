"""From raw documents to packed training sequences, in five stages.

Each stage takes the Spark session, the previous stage's output, and the data directory. All but the last return
only the columns of ``documents``, dropping extra columns regardless of their names. In every stage:

- null ``doc_id``, ``lang``, ``source`` and ``n_chars`` values pass through;
- rows that share an id are evaluated independently;
- texts are never truncated, regardless of length;
- empty input produces empty output.
"""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, octet_length, when

from tillroll.llm import decontamination, jaccard, language, packing, repeats
from tillroll.llm.queries import build_packing_manifest, read_table, build_token_pieces
from tillroll.runtime import files
from tillroll.runtime.scratch import write_and_reload
from tillroll.runtime.session import build_session
from tillroll.sources.sinks import write_table

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

# A passage of more than 50 words has at least this many bytes, unless its words average under three letters.
PASSAGE_BYTES = 200


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Fit a language classifier on the labelled rows and drop documents that match no known language.

    Texts with no letters, including null and empty texts, are also dropped. Duplicate rows are kept or dropped
    together. If no row is labelled, every text containing a letter is kept.
    """
    docs = docs.select(DOCUMENT_COLUMNS)
    return language.drop_rejected(docs, language.fit_language_model(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest ``doc_id`` in each group.

    Only one copy is kept if that row is itself duplicated. Null and empty texts are never grouped and are all kept.
    """
    return jaccard.drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove every occurrence of each repeated passage and recompute ``n_chars`` for the shortened texts.

    Documents emptied by the removal are dropped, including duplicate rows of at least ``PASSAGE_BYTES`` bytes of text.
    Null, empty and shorter texts are kept.
    """
    deduped_df = repeats.drop_repeats(
        docs.select(*DOCUMENT_COLUMNS, octet_length("text").alias("before")),
        PASSAGE_BYTES,
    )
    is_shortened = octet_length("text") < col("before")
    n_chars = when(is_shortened, length("text")).otherwise(col("n_chars"))
    return deduped_df.withColumn("n_chars", n_chars).select(DOCUMENT_COLUMNS)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or an entire shorter item.

    Null and empty texts are kept. Duplicate rows are kept or dropped together.
    """
    return decontamination.drop_contaminated(
        docs.select(DOCUMENT_COLUMNS), read_table(spark, data_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents into sequences of 1024 tokens and return one row per piece.

    A null or empty text yields only the end-of-document token. Duplicate rows are each packed.
    """
    return build_packing_manifest(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("ngram_jaccard_join", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents in ``data_dir``, materializing each result in the shared directory."""
    return _apply_stages(STAGES, spark, data_dir)


def publish(spark: SparkSession, data_dir: str, output: str) -> None:
    """Write the training data: the filtered ``documents`` and the packed ``sequences`` of their token ids."""
    docs = write_table(
        _apply_stages(STAGES[:-1], spark, data_dir), files.join(output, "documents")
    )
    write_table(
        packing.assemble_sequences(packing.pack_pieces(build_token_pieces(docs))),
        files.join(output, "sequences"),
    )


def _apply_stages(
    stages: Sequence[tuple[str, Callable]], spark: SparkSession, data_dir: str
) -> DataFrame:
    docs = read_table(spark, data_dir, "documents")
    for name, stage in stages:
        docs = write_and_reload(stage(spark, docs, data_dir), name)
    return docs


def main() -> None:
    """Run the pipeline with the input and output directories given on the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output", help="folder for the cleaned documents and the training sequences"
    )
    args = parser.parse_args()
    publish(build_session("corpus-pipeline"), args.data, args.output)


if __name__ == "__main__":
    main()
