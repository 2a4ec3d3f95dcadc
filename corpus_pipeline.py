"""Turn raw documents into packed training sequences, stage by stage.

``STAGES`` names the steps in order.  Each takes (spark, docs, folder) and
returns a DataFrame; ``run`` writes every result as Parquet and gives it to the
next stage.  All but the last keep the columns of ``documents``.

A stage's result reads tables that the stage has written.  They are deleted
when a later stage starts from other files, that is, once the result itself
has been written.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import language_id, ngram_join, packing, secret_scan, substring_dedup
from tillroll.llm.common import recording, remove_tables, written

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

_left_over: list[str] = []


def _tidy(stage: Stage) -> Stage:
    """Delete what earlier stages left, unless ``docs`` still reads it, and note what this one writes."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        # Every table's folder has a name of its own.
        read = {part for file in docs.inputFiles() for part in file.split("/")} if _left_over else set()
        if not any(path.rsplit("/", 1)[-1] in read for path in _left_over):
            remove_tables(spark, _left_over)
            _left_over.clear()
        with recording(_left_over):
            return stage(spark, docs, folder)

    return run_stage


def _documents(docs: DataFrame, found: DataFrame, text: Column | None = None) -> DataFrame:
    """The columns of ``docs`` that an operator carried along, with a new text and its length if given."""
    columns = {name: F.col(f"kept.`{name}`") for name in docs.columns if text is None or name not in ("text", "n_chars")}
    if text is not None:
        columns |= {"text": text, "n_chars": F.length(text).cast(docs.schema["n_chars"].dataType)}
    return found.select(*[columns[name].alias(name) for name in docs.columns])


def _without_text(docs: DataFrame) -> tuple[str, ...]:
    """What to carry through an operator that gives the text back itself."""
    return tuple(name for name in docs.columns if name not in ("text", "n_chars"))


@_tidy
def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in none of the languages that the labelled ones are in, and those without a letter.

    Without any label there is nothing to learn from, and all documents with letters stay.
    """
    model, bound = language_id.train_to_reject(docs)
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language_id.identify(docs, model, keep=tuple(docs.columns))
    # A text without letters has a score of 0.
    return _documents(docs, found.where((F.col("lang_pred") != language_id.UNDETERMINED) | F.col("score").between(1e-9, bound)))


@_tidy
def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies: that with the smallest id."""
    return ngram_join.one_of_similar(docs)


@_tidy
def remove_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 50 words or more that an earlier document has; documents left empty go."""
    found = substring_dedup.remove_repeated_passages(docs, keep=_without_text(docs), as_is=True)
    return _documents(docs, found.where("n_words = 0 or n_removed < n_words"), F.col("kept_text"))


@_tidy
def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace access keys and other secrets by a mark."""
    forest = secret_scan.default_forest()
    return _documents(docs, secret_scan.scan_secrets(docs, forest, keep=_without_text(docs)), F.col("clean_text"))


@_tidy
def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of documents in training sequences of 4096 tokens."""
    return packing.pack_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_similar),
    ("repeated passages", remove_repeated_passages),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``folder``."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    before: list[str] = []
    for name, stage in STAGES:
        result: list[str] = []
        staged = stage(spark, docs, folder)
        with recording(result):
            docs = written(staged, name.replace(" ", "-"))
        remove_tables(spark, before)
        before = result
    return docs
