"""From raw documents to packed training sequences.

Each stage takes the session, the documents that the stage before it kept, and
the folder of tables; all but the last return documents with their columns.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxlake.llm.decontaminate import contamination
from boxlake.llm.near_duplicates import near_duplicate_groups
from boxlake.llm.packing import pack
from boxlake.llm.personal_data import find_personal_data, mask_personal_data
from boxlake.llm.stages import documents_table, small_side, written
from boxlake.llm.toxicity import learn_tagger, tag_toxicity

MOST_TOXICITY = 0.7
#: Up to so many dropped documents travel to all tasks (about 100 bytes each); more are joined by a shuffle.
BROADCAST_ROWS = 1_000_000


def unused(docs: DataFrame, name: str) -> str:
    """The name, with as many underscores before it as no column of the documents has."""
    while name.lower() in [c.lower() for c in docs.columns]:
        name = "_" + name
    return name


def located(docs: DataFrame, column: str) -> DataFrame:
    """Documents with their file and place in it, which tell even repeated rows apart.

    Unlike a running number it stays the same however the files are dealt to
    tasks, so no numbered copy is needed. Documents that are not read from files are written first.
    """
    place = F.struct("_metadata.file_path", "_metadata.row_index").alias(column)
    try:
        return docs.select("*", place)
    except AnalysisException:
        return written(docs, "documents").select("*", place)


def without(docs: DataFrame, dropped: DataFrame, column: str) -> DataFrame:
    """Leave out the documents whose places are in ``dropped``; texts are shuffled only if these are very many."""
    return docs.join(small_side(written(dropped, "dropped"), BROADCAST_ROWS), column, "left_anti").drop(column)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the tagger, fitted to the labelled ones, doesn't find toxic."""
    tagger = learn_tagger(docs, documents_table(spark, sf_dir, "labels"))
    score, spans = unused(docs, "toxicity"), unused(docs, "spans")
    scored = tag_toxicity(docs, tagger, score_col=score, spans_col=spans)
    return scored.where(F.col(score) < MOST_TOXICITY).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near duplicates."""
    place = unused(docs, "place")
    rows = located(docs, place)
    groups = written(near_duplicate_groups(rows, place), "duplicate-groups")
    first = groups.groupBy("group").agg(F.min("id").alias("id"))
    dropped = groups.select("id").join(first.select("id"), "id", "left_anti").withColumnRenamed("id", place)
    return without(rows, dropped, place)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that share no passage with the benchmark."""
    place = unused(docs, "place")
    rows = located(docs, place)
    found = contamination(rows, documents_table(spark, sf_dir, "benchmark"), place).where(F.size("runs") > 0)
    return without(rows, found.select(F.col("id").alias(place)), place)


def mask_private(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind in brackets and ``n_chars`` counted anew."""
    spans = unused(docs, "spans")
    masked = mask_personal_data(find_personal_data(docs, spans_col=spans), spans_col=spans)
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training sequence and place of each piece of each document."""
    return pack(docs).withColumnRenamed("id", "doc_id")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", mask_private),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``; each stage's result is written before the next one reads it."""
    docs = documents_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
