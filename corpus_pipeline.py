"""Pipeline from raw documents to packed training sequences. See ``watchmill.llm.stages``."""

from pyspark.sql import DataFrame, SparkSession

from watchmill.llm import stages

STAGES = [
    ("quality", stages.keep_good_quality),
    ("near_duplicates", stages.keep_one_of_each_class),
    ("decontamination", stages.keep_uncontaminated),
    ("pii", stages.redact_personal_data),
    ("packing", stages.pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed document chunks."""
    return stages.run_stages(spark, [stage for _, stage in STAGES], sf_dir)
