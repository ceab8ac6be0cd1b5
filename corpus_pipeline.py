"""Pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``. Its output is checkpointed as Parquet and read back as the next
stage's input, so losing an executor recomputes only part of a stage, and a failed run repeats at most one stage.

Stages never truncate texts, and return no rows for an empty corpus. Stages that pass texts to Python workers first
configure the session to use small batches, because the same executors are reused across all stages.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length, when

from demandcast.llm import plans
from demandcast.llm.boilerplate import remove_boilerplate
from demandcast.llm.frames import use_small_batches
from demandcast.llm.language import fit_dictionaries, identify_language
from demandcast.llm.mixing import apply_mix, explode_copies
from demandcast.llm.packing import pack_documents
from demandcast.llm.simhash import drop_near_duplicates
from demandcast.llm.vocabularies import vocabulary_path
from demandcast.sources import outputs
from demandcast.sources.catalog import table_path
from demandcast.sources.location import Location
from demandcast.sources.workspace import resolve_output_dir

# Output columns of every stage except the last. All stages ignore any other input columns.
COLUMNS = plans.DOCUMENTS.names


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose language cannot be identified, including null texts and texts with no letters.

    Dictionaries are fitted on documents labeled with a ``lang``, and missing labels are filled with the prediction.
    If no document is labeled, the result is empty. Duplicate rows are kept or dropped together and count once in fitting.
    """
    use_small_batches(spark)
    accepted = identify_language(docs, fit_dictionaries(docs)).filter(~col("rejected"))
    return accepted.withColumn("lang", coalesce("lang", "lang_pred")).select(*COLUMNS)


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in many sources, and update ``n_chars`` for the modified texts.

    Null and empty texts pass through. An all-boilerplate document is treated as a mirrored page and left unchanged for
    the next stage to deduplicate. Duplicate rows are preserved and do not increase a line's source count. Null sources
    count as one source.
    """
    cleaned = remove_boilerplate(docs.select(*COLUMNS), spare_mirrors=True)
    n_chars = when(col("n_removed") > 0, length("text")).otherwise(col("n_chars"))
    return cleaned.withColumn("n_chars", n_chars).select(*COLUMNS)


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each SimHash group. Null and empty texts form one group.

    Duplicate rows are reduced to one. Null ids sort last, and rows that share an id are compared by text.
    """
    use_small_batches(spark)
    return drop_near_duplicates(docs.select(*COLUMNS))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times, keeping its id, so that every source meets its target word count.

    Null and empty texts count as zero words and are sampled normally. Null sources form one source, ordered last.
    Duplicate rows each count towards their source's size and are sampled together.
    """
    plan = plans.plan_production_mix(plans.word_sizes(docs))
    return explode_copies(apply_mix(docs, plan, plans.MIX_BUDGET)).select(*COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and pack the token chunks into sequences.

    A null or empty text yields a single end token. The output is keyed by ``doc_id``, ``copy`` and ``piece``, and two
    copies of a document never share a sequence.
    """
    use_small_batches(spark)
    packed = pack_documents(docs, vocabulary_path(plans.PACKING_VOCABULARY))
    return packed.withColumn("ids_crc32", crc32("token_ids"))


STAGES = [
    ("language_id", keep_identified_languages),
    ("line_dedup", strip_boilerplate),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output.

    Each stage writes to its own subdirectory of ``output_dir``, which defaults to a new directory under
    ``spark.checkpoint.dir``. A rerun with the same directory skips completed stages whose input is unchanged.
    """
    output_dir = resolve_output_dir(spark, output_dir, "corpus")
    docs = plans.read_documents(spark, sf_dir)
    version = Location(spark, table_path(spark, sf_dir, "documents")).fingerprint()
    for name, stage in STAGES:
        path = f"{output_dir}/{name}"
        if (
            not outputs.is_published(spark, path)
            or outputs.read_metadata(spark, path)["made_from"] != version
        ):
            outputs.publish_table(
                stage(spark, docs, sf_dir),
                path,
                made_from=version,
                version=uuid.uuid4().hex,
            )
        docs = outputs.read_published(spark, path)
        version = outputs.read_metadata(spark, path)["version"]
    return docs
