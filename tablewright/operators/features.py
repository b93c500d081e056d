"""Category encoding and feature vectors with stock MLlib stages.

* ``StringIndexer`` maps each category column to 0.0 ... k-1, most frequent
  first, ties by value; null and values unseen when fitting get index k
  (``handleInvalid="keep"``).  All columns are fitted in one pass.
* ``OneHotEncoder`` turns an index into k indicator slots; the last slot
  (index k: null or unseen) is left out, so it is all zeros.
* ``VectorAssembler`` concatenates numbers, indexes and indicator blocks.

Only the vocabularies reach the driver; rows are encoded by the executors.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INDEX_SUFFIX = "_index"
ONE_HOT_SUFFIX = "_ohe"


def index_names(columns: list[str]) -> list[str]:
    return [c + INDEX_SUFFIX for c in columns]


def one_hot_names(columns: list[str]) -> list[str]:
    return [c + ONE_HOT_SUFFIX for c in columns]


def category_indexer(columns: list[str], invalid: str = "keep") -> StringIndexer:
    """One indexer for all category columns: frequency order, ties by value."""
    return StringIndexer(
        inputCols=list(columns),
        outputCols=index_names(columns),
        stringOrderType="frequencyDesc",
        handleInvalid=invalid,
    )


def index_categories(df: DataFrame, columns: list[str], invalid: str = "error") -> tuple[DataFrame, StringIndexerModel]:
    """Add ``<column>_index`` for each category column; returns the frame and the fitted model.

    By default a null or unseen value raises; ``invalid="keep"`` gives it index k.
    """
    model = category_indexer(columns, invalid).fit(df)
    return model.transform(df), model


def one_hot_encoder(index_cols: list[str], out_cols: list[str], drop_last: bool = True) -> OneHotEncoder:
    return OneHotEncoder(inputCols=list(index_cols), outputCols=list(out_cols), dropLast=drop_last)


def one_hot(df: DataFrame, index_cols: list[str], out_cols: list[str], drop_last: bool = True) -> DataFrame:
    """Indicator vectors for index columns produced by ``index_categories``."""
    return one_hot_encoder(index_cols, out_cols, drop_last).fit(df).transform(df)


def feature_assembler(columns: list[str], out_col: str = "features") -> VectorAssembler:
    return VectorAssembler(inputCols=list(columns), outputCol=out_col)


def assemble_features(df: DataFrame, columns: list[str], out_col: str = "features") -> DataFrame:
    """Concatenate numeric, index and vector columns, in the given order, into one vector."""
    return feature_assembler(columns, out_col).transform(df)


def feature_columns(numeric: list[str], categorical: list[str], include_indexes: bool = True) -> list[str]:
    """Vector layout: numbers, then indexes (optional), then indicator blocks, each in column order."""
    return list(numeric) + (index_names(categorical) if include_indexes else []) + one_hot_names(categorical)


def feature_pipeline(numeric: list[str], categorical: list[str], include_indexes: bool = True) -> Pipeline:
    """Index, one-hot encode and assemble; fit it on training rows, then transform any rows."""
    assembler = feature_assembler(feature_columns(numeric, categorical, include_indexes))
    if not categorical:
        return Pipeline(stages=[assembler])
    return Pipeline(
        stages=[
            category_indexer(categorical, invalid="keep"),
            one_hot_encoder(index_names(categorical), one_hot_names(categorical)),
            assembler,
        ]
    )


def fill_numbers(df: DataFrame, numeric: list[str], value: float = 0) -> DataFrame:
    """Numeric predictors with null as ``value``; the label and text columns are untouched."""
    return df.fillna(value, subset=list(numeric)) if numeric else df


def fit_encoders(train: DataFrame, numeric: list[str], categorical: list[str], include_indexes: bool = True) -> PipelineModel:
    return feature_pipeline(numeric, categorical, include_indexes).fit(fill_numbers(train, numeric))


def encode(model: PipelineModel, df: DataFrame, numeric: list[str]) -> DataFrame:
    return model.transform(fill_numbers(df, numeric))


def filling_stage(numeric: list[str], value: float = 0) -> SQLTransformer:
    """``fill_numbers`` as a pipeline stage, so that a saved model can take raw rows."""
    filled = ", ".join(f"coalesce(`{c}`, {value}) AS `{c}`" for c in numeric)
    return SQLTransformer(statement=f"SELECT * EXCEPT ({', '.join(f'`{c}`' for c in numeric)}), {filled} FROM __THIS__")


def vocabulary_sizes(model: PipelineModel | StringIndexerModel) -> list[int]:
    """k for each category column of a fitted encoder (null and unseen values excluded)."""
    indexer = model if isinstance(model, StringIndexerModel) else model.stages[0]
    return [len(labels) for labels in indexer.labelsArray] if isinstance(indexer, StringIndexerModel) else []


def as_array(vector: str | Column) -> Column:
    """An ML vector column as ``array<double>`` for output."""
    return vector_to_array(F.col(vector) if isinstance(vector, str) else vector, "float64")


def category_vocabulary(df: DataFrame, columns: list[str]) -> DataFrame:
    """``(column, value, rows, index)``: the learned state of the category encoder.

    Indexes come from the fitted indexer itself (values by count descending,
    ties by value; null as index k); row counts come from one aggregation over
    the data, all columns at once.  The vocabulary is already on the Spark
    driver (the indexer keeps it), so it is turned into a small table and
    joined to the counts.
    """
    spark = df.sparkSession
    model = category_indexer(columns, invalid="keep").fit(df)
    entries = [(c, v, float(i)) for c, labels in zip(columns, model.labelsArray) for i, v in enumerate(labels)]
    sizes = [(c, float(len(labels))) for c, labels in zip(columns, model.labelsArray)]
    indexes = spark.createDataFrame(entries, "column string, value string, index double")
    stacked = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in columns])
        ).alias("_cell")
    ).select("_cell.*")
    counts = stacked.groupBy("column", "value").agg(F.count(F.lit(1)).alias("rows"))
    known = counts.where(F.col("value").isNotNull()).join(indexes, ["column", "value"])
    null_index = F.broadcast(spark.createDataFrame(sizes, "column string, index double"))
    nulls = counts.where(F.col("value").isNull()).join(null_index, "column")
    return known.select("column", "value", "rows", "index").unionByName(nulls.select("column", "value", "rows", "index"))
