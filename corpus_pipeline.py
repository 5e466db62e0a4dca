"""Five-stage pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables,
and processes the full output of the previous stage. All stages but the last preserve their input
columns, regardless of name. The first stage drops null, empty and very short texts, and the third
drops duplicate rows. Empty input produces empty output.

    spark-submit --properties-file secrets.conf corpus_pipeline.py <tables> <new output folder>

The Spark config must set ``spark.checkpoint.dir`` and ``spark.tallymill.pseudonyms.secret``.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.llm import (
    bpe,
    packing,
    pseudonyms,
    quality_classifier,
    quality_rules,
    simhash,
)
from tallymill.llm.queries import (
    get_pseudonym_key,
    train_quality_forest,
    require_pseudonym_key,
)
from tallymill.runtime.session import build_session
from tallymill.runtime.workspace import Workspace
from tallymill.sources.tables import read_repartitioned


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or too far from their language's reference."""
    evaluated_df = quality_rules.judge(
        _nest_row_with_text(docs, "lang"), quality_rules.fit_references(docs)
    )
    return evaluated_df.filter("kept").select("document.*")


def apply_quality_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents the classifier rejects. Without usable labels, warn and keep all documents.

    The classifier is trained on the raw corpus, which still contains low-quality examples.
    """
    return quality_classifier.filter_accepted(docs, train_quality_forest(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group."""
    return simhash.drop_near_duplicates(docs)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII in the text with pseudonyms and adjust ``n_chars`` by the change in length."""
    pseudonymised_df = pseudonyms.pseudonymise(
        _nest_row_with_text(docs), get_pseudonym_key(spark)
    )
    updated_doc = F.col("document").withField("text", F.col("text"))
    if n_chars_type := dict(docs.dtypes).get("n_chars"):
        length_delta = F.length("text") - F.length("document.text")
        updated_doc = updated_doc.withField(
            "n_chars", (F.col("document.n_chars") + length_delta).cast(n_chars_type)
        )
    return pseudonymised_df.select(updated_doc.alias("document")).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a training sequence."""
    packed_df = packing.pack(packing.chunk_documents(docs, bpe.Vocabulary.load()))
    checksum = F.crc32("ids").alias("ids_crc32")
    position_cols = "sequence_id", "offset"
    return packed_df.select(
        "doc_id", "piece", "start", "length", checksum, *position_cols, "ids"
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("quality_classifier", apply_quality_classifier),
    ("simhash_near_dedup", drop_near_duplicates),
    ("pii", replace_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, staging results as Parquet in the shared scratch directory."""
    docs = read_repartitioned(spark, sf_dir, "documents")
    workspace = Workspace(spark, "corpus-pipeline")
    *upstream_stages, final_stage = (stage for _, stage in STAGES)
    for stage in upstream_stages:
        docs = workspace.store("documents", stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)


def main(input_dir: str, output_dir: str) -> None:
    """Run the pipeline and write the packed chunks. Fail fast if no pseudonym key is configured."""
    spark = build_session()
    require_pseudonym_key(spark)
    run(spark, input_dir).write.parquet(output_dir)


def _nest_row_with_text(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Nest each row in a struct alongside ``text`` so operators cannot overwrite its columns."""
    return docs.select(F.struct("*").alias("document"), "text", *extra_cols)


if __name__ == "__main__":
    main(*sys.argv[1:])
