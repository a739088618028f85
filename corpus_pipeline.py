"""From raw documents to training sequences: quality, language, near-duplicates, packing.

Each stage takes (spark, docs, sf_dir) and returns a table; ``run`` writes it as
Parquet in the shared checkpoint folder and hands it to the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargolake.llm import language_id
from cargolake.llm.packing import pack_documents
from cargolake.llm.queries import tokenizer
from cargolake.llm.simhash import keep_one_per_group
from cargolake.llm.staging import staged
from cargolake.llm.text_quality import LineRules, clean_documents


#: A text stays if its language is at least this probable among those the model knows.
LEAST_PROBABILITY = 0.5


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove bad lines and the documents that lose too much by it.

    Short documents stay if their lines are good, since sequences are packed from several.
    """
    return clean_documents(docs, LineRules(min_words=1))


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write each document's language to ``lang``, and drop those whose language can't be told.

    The model is trained on the labelled documents, and its finding replaces their labels.
    If none is labelled, every document with a letter stays, without a language.
    """
    model = language_id.train(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    scored = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), language_id.predicted(F.col("text"), model).alias("found"))
    told = (F.col("found.lang") != language_id.UNDETERMINED) & (F.col("found.score") >= LEAST_PROBABILITY)
    changed = {"lang": F.col("found.lang")}
    return scored.filter(told).select(*[changed.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns])


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose fingerprints (4-word shingles) are linked by 4 bits or fewer."""
    return keep_one_per_group(docs, shingle_words=4, max_distance=4)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into sequences of up to 2,048 tokens."""
    return pack_documents(docs, tokenizer("word_bpe_49k.json"))


STAGES = [
    ("quality_rules", quality_rules),
    ("language_id", known_language),
    ("simhash_near_dedup", near_duplicates),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of a folder."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name)
    return docs
