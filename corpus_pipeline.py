"""Preparation of a text corpus for training, stage by stage.

Each stage takes the documents its predecessor kept and returns documents, the last one their token ids.
Results are written to the shared checkpoint folder between stages, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskbook.llm.common import read_table, stored
from riskbook.llm.mixing import mixed
from riskbook.llm.personal_data import without_personal_data
from riskbook.llm.pieces import encoded
from riskbook.llm.quality import good_documents
from riskbook.llm.simhash import without_near_duplicates


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return good_documents(docs, read_table(spark, sf_dir, "labels"))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return without_near_duplicates(docs, shingle=3, max_bits=2)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return without_personal_data(docs).selectExpr("* EXCEPT (n_chars)", "char_length(text) AS n_chars").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixed(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document of the mix."""
    return encoded(docs).selectExpr("doc_id", "size(ids) AS n_tokens", "ids")


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_copy),
    ("personal_data", hide_personal_data),
    ("mix", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
