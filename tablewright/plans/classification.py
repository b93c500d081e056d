"""Classification jobs over the labelled extract: balancing, splitting, encoding, ten presets.

The labelled extract (``pair_features``) has a unique ``row_id``, three
category columns, three integer predictors and a 0/1 ``class`` (about two
zeros per one).  The job balances the classes by keeping every class-1 row
and a keyed random share of the rest, splits 70/30 with keyed draws, learns
the category encoders on the training rows only, stores the encoded rows and
fits the presets on them.  Random choices depend only on the seed and
``row_id`` (see ``tablewright.functions.keyed_draw``), so every run, partition
layout and task retry gives the same rows.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from tablewright.operators import evaluation, features, models, naive_bayes, sampling
from tablewright.session import work_path
from tablewright.sources.tables import table_path

LABELLED = "pair_features"
KEY = "row_id"
LABEL = "class"
CATEGORICAL = ["predss_r2_4", "predss_r2_3", "pssm_r1_m4_f"]
NUMERIC = ["predss_r2", "pssm_r2_m3_a", "pssm_r1_4_w"]
SEED = 1234
SPLIT_WEIGHTS = (0.7, 0.3)

# The declared schema of the labelled extract.
LABELLED_SCHEMA = StructType(
    [
        StructField("row_id", LongType(), True),
        StructField("predss_r2_4", StringType(), True),
        StructField("predss_r2_3", StringType(), True),
        StructField("pssm_r1_m4_f", StringType(), True),
        StructField("predss_r2", IntegerType(), True),
        StructField("pssm_r2_m3_a", IntegerType(), True),
        StructField("pssm_r1_4_w", IntegerType(), True),
        StructField("class", IntegerType(), True),
    ]
)


def read_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled extract read with its declared schema."""
    return spark.read.schema(LABELLED_SCHEMA).parquet(table_path(data_dir, LABELLED))


# ---------------------------------------------------------------- SQL statements
# The keyed draw in DuckDB: the first 32 bits of md5(salt || ':' || key) over 2^32.
def _draw_sql(salt: str, key: str = "row_id") -> str:
    return (
        f"(CAST(concat('0x', substr(md5(concat('{salt}', ':', CAST({key} AS VARCHAR))), 1, 8)) AS BIGINT)"
        " / 4294967296.0)"
    )


_LABELLED_COLUMNS = "row_id, predss_r2_4, predss_r2_3, pssm_r1_m4_f, predss_r2, pssm_r2_m3_a, pssm_r1_4_w, class"

FILTER_CLASS_SQL = f"SELECT {_LABELLED_COLUMNS} FROM pair_features WHERE class = 1"

FILL_NUMERIC_NULLS_SQL = """
SELECT row_id, predss_r2_4, predss_r2_3, pssm_r1_m4_f,
       coalesce(predss_r2, 0) AS predss_r2, coalesce(pssm_r2_m3_a, 0) AS pssm_r2_m3_a,
       coalesce(pssm_r1_4_w, 0) AS pssm_r1_4_w, class
FROM pair_features
"""

CLASS_RATIO_SQL = """
SELECT count_if(class = 1) AS ones, count_if(class = 0) AS zeros, count_if(class IS NULL) AS nulls,
       CASE WHEN count_if(class = 0) = 0 THEN NULL
            ELSE CAST(count_if(class = 1) AS DOUBLE) / count_if(class = 0) END AS ratio
FROM pair_features
"""

SAMPLE_ROWS_SQL = f"SELECT {_LABELLED_COLUMNS} FROM pair_features WHERE {_draw_sql('sample:1234')} < 0.1"

_BALANCED_SQL = f"""
WITH class_sizes AS (
  SELECT count_if(class = 1) AS n_base, count_if(class <> 1) AS n_other FROM pair_features
), balanced AS (
  SELECT p.* FROM pair_features p, class_sizes c
  WHERE p.class = 1
     OR (p.class <> 1 AND {_draw_sql('sample:1234', 'p.row_id')} < least(1.0, CAST(c.n_base AS DOUBLE) / c.n_other))
), marked AS (
  SELECT *, CASE WHEN {_draw_sql('split:1234')} < 0.7 THEN 'train' ELSE 'test' END AS split FROM balanced
)
"""

UNDERSAMPLE_SQL = _BALANCED_SQL + f"SELECT {_LABELLED_COLUMNS} FROM balanced"

TRAIN_TEST_SPLIT_SQL = f"""
SELECT row_id, CASE WHEN {_draw_sql('split:1234')} < 0.7 THEN 'train' ELSE 'test' END AS split
FROM pair_features
"""

BALANCE_REPORT_SQL = _BALANCED_SQL + """
, before AS (SELECT count_if(class = 1) AS ones, count_if(class = 0) AS zeros FROM pair_features)
, after AS (SELECT count_if(class = 1) AS ones, count_if(class = 0) AS zeros FROM balanced)
SELECT b.ones AS ones_before, b.zeros AS zeros_before,
       CASE WHEN b.zeros = 0 THEN NULL ELSE CAST(b.ones AS DOUBLE) / b.zeros END AS ratio_before,
       a.ones AS ones_after, a.zeros AS zeros_after,
       CASE WHEN a.zeros = 0 THEN NULL ELSE CAST(a.ones AS DOUBLE) / a.zeros END AS ratio_after
FROM before b, after a
"""

SPLIT_CLASS_MIX_SQL = _BALANCED_SQL + "SELECT split, class, count(*) AS rows FROM marked GROUP BY split, class"

BALANCED_SPLIT_SQL = _BALANCED_SQL + f"SELECT {_LABELLED_COLUMNS}, split FROM marked"


def _vocabulary_ctes(source: str) -> str:
    parts = []
    for c in CATEGORICAL:
        parts.append(
            f"""vocab_{c} AS (
  SELECT {c} AS value, count(*) AS rows,
         CAST(row_number() OVER (ORDER BY count(*) DESC, {c}) - 1 AS DOUBLE) AS idx
  FROM {source} WHERE {c} IS NOT NULL GROUP BY {c}
), size_{c} AS (SELECT CAST(count(*) AS DOUBLE) AS k FROM vocab_{c})"""
        )
    return ",\n".join(parts)


def _indexed_cte(source: str, extra: str) -> str:
    """Rows of ``source`` with ``<c>_index`` and the vocabulary size ``<c>_k`` of each category column."""
    cols = ", ".join(
        f"coalesce(v_{c}.idx, (SELECT k FROM size_{c})) AS {c}_index, (SELECT k FROM size_{c}) AS {c}_k"
        for c in CATEGORICAL
    )
    joins = " ".join(f"LEFT JOIN vocab_{c} v_{c} ON v_{c}.value = p.{c}" for c in CATEGORICAL)
    return f"indexed AS (SELECT p.row_id, {extra}, {cols} FROM {source} p {joins})"


def _one_hot_sql(c: str) -> str:
    return f"list_transform(range(CAST({c}_k AS BIGINT)), lambda i: CASE WHEN i = {c}_index THEN 1.0 ELSE 0.0 END)"


_FEATURES_SQL = f"""list_concat(
         [predss_r2, pssm_r2_m3_a, pssm_r1_4_w],
         [{', '.join(f'{c}_index' for c in CATEGORICAL)}],
         {', '.join(_one_hot_sql(c) for c in CATEGORICAL)}
       ) AS features"""

_NUMBERS_SQL = (
    "p.class, CAST(coalesce(p.predss_r2, 0) AS DOUBLE) AS predss_r2, "
    "CAST(coalesce(p.pssm_r2_m3_a, 0) AS DOUBLE) AS pssm_r2_m3_a, "
    "CAST(coalesce(p.pssm_r1_4_w, 0) AS DOUBLE) AS pssm_r1_4_w"
)

INDEX_CATEGORIES_SQL = f"""
WITH {_vocabulary_ctes('pair_features')},
{_indexed_cte('pair_features', 'p.class')}
SELECT row_id, {', '.join(f'{c}_index' for c in CATEGORICAL)} FROM indexed
"""

CATEGORY_VOCABULARY_SQL = f"""
WITH {_vocabulary_ctes('pair_features')}
""" + "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column, value, rows, idx AS index FROM vocab_{c}
UNION ALL
SELECT '{c}' AS column, NULL AS value, count(*) AS rows, (SELECT k FROM size_{c}) AS index
FROM pair_features WHERE {c} IS NULL HAVING count(*) > 0"""
    for c in CATEGORICAL
)

ONE_HOT_SQL = f"""
WITH {_vocabulary_ctes('pair_features')},
{_indexed_cte('pair_features', 'p.class')}
SELECT row_id, {', '.join(f'{_one_hot_sql(c)} AS {c}_ohe' for c in CATEGORICAL)} FROM indexed
"""

ASSEMBLE_FEATURES_SQL = f"""
WITH {_vocabulary_ctes('pair_features')},
{_indexed_cte('pair_features', _NUMBERS_SQL)}
SELECT row_id, class, {_FEATURES_SQL} FROM indexed
"""

ENCODED_FEATURES_SQL = (
    _BALANCED_SQL
    + ", train_rows AS (SELECT * FROM marked WHERE split = 'train'),\n"
    + _vocabulary_ctes("train_rows")
    + ",\n"
    + _indexed_cte("marked", "p.split, " + _NUMBERS_SQL)
    + f"""
SELECT row_id, split, class, {_FEATURES_SQL} FROM indexed
"""
)


# ---------------------------------------------------------------- preparation
def balance(df: DataFrame, key: str = KEY, label: str = LABEL, seed: int = SEED) -> DataFrame:
    """Every class-1 row and a keyed random share of the other labelled rows, sized to match."""
    return sampling.undersample(df, label, base_class=1, ratio=1.0, seed=seed, key=key)


def mark_split(df: DataFrame, key: str = KEY, seed: int = SEED) -> DataFrame:
    return sampling.assign_split(df, key, SPLIT_WEIGHTS, seed)


def balanced_marked(df: DataFrame, key: str = KEY, label: str = LABEL, seed: int = SEED, balance_on: str = "all") -> DataFrame:
    """Labelled rows with ``split``; balanced before splitting (``all``) or training rows only (``train``)."""
    labelled = df.where(F.col(label).isNotNull())
    if balance_on == "all":
        return mark_split(balance(labelled, key, label, seed), key, seed)
    if balance_on == "train":
        marked = mark_split(labelled, key, seed)
        train = balance(marked.where(F.col("split") == "train"), key, label, seed)
        return train.unionByName(marked.where(F.col("split") == "test"))
    raise ValueError("balance_on must be 'all' or 'train'")


def store_split(marked: DataFrame, path: str) -> DataFrame:
    """Write training and test rows as two tables (``<path>/split=train`` and ``split=test``) in one pass."""
    marked.write.mode("overwrite").partitionBy("split").parquet(path)
    return marked.sparkSession.read.parquet(path)


@dataclass
class Prepared:
    """Encoded training and test rows, as stored, and the encoder fitted on the training rows."""

    train: DataFrame
    test: DataFrame
    encoder: PipelineModel
    max_bins: int
    key: str
    label: str


def prepare(
    df: DataFrame,
    key: str = KEY,
    label: str = LABEL,
    numeric: list[str] = NUMERIC,
    categorical: list[str] = CATEGORICAL,
    seed: int = SEED,
    balance_on: str = "all",
    include_indexes: bool = True,
) -> Prepared:
    """Balance, split, learn encoders on training rows only, and store the encoded rows."""
    stored = store_split(balanced_marked(df, key, label, seed, balance_on), work_path(df.sparkSession, "split"))
    return encode_split(stored, key, label, numeric, categorical, include_indexes)


def encode_split(
    stored: DataFrame,
    key: str = KEY,
    label: str = LABEL,
    numeric: list[str] = NUMERIC,
    categorical: list[str] = CATEGORICAL,
    include_indexes: bool = True,
) -> Prepared:
    """Learn encoders on the rows whose ``split`` is ``train``, and store all rows encoded."""
    spark = stored.sparkSession
    train_rows = stored.where(F.col("split") == "train")
    encoder = features.fit_encoders(train_rows, numeric, categorical, include_indexes)
    encoded = features.encode(encoder, stored, numeric).select(key, "split", label, "features")
    encoded_path = work_path(spark, "encoded")
    encoded.write.mode("overwrite").partitionBy("split").parquet(encoded_path)
    stored_encoded = spark.read.parquet(encoded_path)
    train = stored_encoded.where(F.col("split") == "train")
    test = stored_encoded.where(F.col("split") == "test")
    # Trees treat the indexes as categories: every value (and the unknown slot) needs a bin.
    max_bins = max([32] + [k + 1 for k in features.vocabulary_sizes(encoder)])
    return Prepared(train, test, encoder, max_bins, key, label)


#: Partitions that models are fitted on, at least, and the most rows of one, about.
#: Seeded fits depend on how rows are laid out, so the number follows from the rows alone.
FIT_PARTITIONS, FIT_ROWS = 16, 500_000


def spread_by_key(df: DataFrame, key: str, partitions: int | None = None) -> DataFrame:
    """Rows partitioned and sorted by key, whatever layout they were stored in.

    Every run then fits on the same layout, so seeded fits repeat.
    """
    partitions = partitions or max(FIT_PARTITIONS, -(-df.count() // FIT_ROWS))
    return df.repartition(partitions, key).sortWithinPartitions(key)


def predictions(prepared: Prepared, presets: list[models.Preset], seed: int = SEED, parallelism: int = 4) -> DataFrame:
    """Fit each preset on the same stored training rows; one row per test row and preset.

    Presets are independent, so up to ``parallelism`` of them are fitted at
    once from a thread pool (as MLlib's ``CrossValidator`` does): Spark runs
    their jobs side by side, which keeps the cluster busy while an iterative
    fit waits between passes.  Each fit is seeded and reads the same persisted
    rows, so results do not depend on the order in which fits finish.
    """
    train = spread_by_key(prepared.train, prepared.key).persist(StorageLevel.MEMORY_AND_DISK)
    try:

        def fit(preset: models.Preset) -> PipelineModel:
            return models.fit_preset(preset, train, prepared.label, max_bins=prepared.max_bins, seed=seed)

        with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(presets)))) as pool:
            fitted = list(pool.map(fit, presets))
        # Every model adds its result to the same rows: the test rows are read once.
        rows = prepared.test
        for i, (preset, model) in enumerate(zip(presets, fitted)):
            scored = models.score_rows(model, rows)
            score = F.col("score") if preset.threshold is not None else F.lit(None)
            result = F.struct(
                F.lit(preset.name).alias("preset"),
                F.lit(preset.family).alias("family"),
                F.col("prediction").cast("double").alias("prediction"),
                score.cast("double").alias("score"),
            )
            rows = scored.select(*rows.columns, result.alias(f"_result_{i}"))
        results = F.explode(F.array(*[f"_result_{i}" for i in range(len(presets))])).alias("_result")
        return rows.select(prepared.key, prepared.label, results).select(
            prepared.key, "_result.preset", "_result.family", prepared.label, "_result.prediction", "_result.score"
        )
    finally:
        train.unpersist()


def compare(prepared: Prepared, presets: list[models.Preset], seed: int = SEED) -> DataFrame:
    """Test error of each preset, from one aggregation over all presets' predictions."""
    scored = predictions(prepared, presets, seed)
    counts = scored.groupBy("preset", "family").agg(
        *evaluation.error_aggregates(prepared.label, "prediction"),
        F.count_distinct("prediction").cast("int").alias("predicted_classes"),
    )
    rates = evaluation.with_rates(counts)
    return rates.select("preset", "family", "n", "n_correct", "accuracy", "test_error", "predicted_classes").orderBy(
        "preset"
    )


def compare_presets(
    df: DataFrame,
    key: str = KEY,
    label: str = LABEL,
    numeric: list[str] = NUMERIC,
    categorical: list[str] = CATEGORICAL,
    presets: list[models.Preset] | None = None,
    balance_on: str = "all",
    include_indexes: bool = True,
    seed: int = SEED,
) -> DataFrame:
    """Balance, split once, encode on training rows, fit every preset and report each one's test error.

    ``balance_on="train"`` balances only the training rows so the test set
    keeps its natural class mix; ``include_indexes=False`` leaves the category
    indexes out of the feature vector (the indicator blocks stay).
    """
    prepared = prepare(df, key, label, numeric, categorical, seed, balance_on, include_indexes)
    return compare(prepared, list(presets or models.PRESETS), seed)


def _preset_rows(prepared: Prepared, presets: list[models.Preset], with_score: bool) -> DataFrame:
    rows = predictions(prepared, presets)
    cols = [prepared.key, "preset", prepared.label, "prediction"]
    if with_score:
        cols.append("score")
    return rows.select(*cols)


# ---------------------------------------------------------------- jobs
def filter_class(spark: SparkSession, data_dir: str, value: int = 1, negate: bool = False) -> DataFrame:
    """Rows of class ``value`` (or, negated, of any other non-null class)."""
    return sampling.filter_class(read_labelled(spark, data_dir), LABEL, value, negate)


def fill_numeric_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null numeric predictors as 0; text columns and the label untouched."""
    return sampling.fill_numeric_nulls(read_labelled(spark, data_dir), 0, NUMERIC)


def class_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-1, class-0 and null-label counts and the ratio of ones to zeros."""
    return sampling.class_ratio(read_labelled(spark, data_dir), LABEL)


def sample_rows(spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = SEED) -> DataFrame:
    """A repeatable 10% sample, each row kept independently."""
    return sampling.sample_rows(read_labelled(spark, data_dir), fraction, seed, key=KEY)


def undersample(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Every class-1 row and a keyed random share of the others, sized to match."""
    return balance(read_labelled(spark, data_dir), seed=seed)


def train_test_split(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """``row_id`` and its set, ``train`` (70%) or ``test`` (30%)."""
    return mark_split(read_labelled(spark, data_dir), seed=seed).select(KEY, "split")


def balance_report(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Class-1 and class-0 counts and their ratio before and after balancing, in one pass."""
    labelled = read_labelled(spark, data_dir)
    kept = sampling.balance_condition(labelled, LABEL, 1, 1.0, seed, KEY)
    one, zero = F.col(LABEL) == 1, F.col(LABEL) == 0
    counts = labelled.agg(
        F.count_if(one).alias("ones_before"),
        F.count_if(zero).alias("zeros_before"),
        F.count_if(one & kept).alias("ones_after"),
        F.count_if(zero & kept).alias("zeros_after"),
    )

    def ratio(ones: str, zeros: str):
        return F.try_divide(F.col(ones).cast("double"), F.col(zeros).cast("double"))

    return counts.select(
        "ones_before", "zeros_before", ratio("ones_before", "zeros_before").alias("ratio_before"),
        "ones_after", "zeros_after", ratio("ones_after", "zeros_after").alias("ratio_after"),
    )


def split_class_mix(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Rows per (set, class) after balancing and splitting."""
    marked = balanced_marked(read_labelled(spark, data_dir), seed=seed)
    return marked.groupBy("split", LABEL).agg(F.count(F.lit(1)).alias("rows"))


def balanced_split(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Balance and split, store the training and test tables, return their rows with ``split``."""
    marked = balanced_marked(read_labelled(spark, data_dir), seed=seed)
    stored = store_split(marked, work_path(spark, "balanced_split"))
    return stored.select(*LABELLED_SCHEMA.fieldNames(), "split")


def index_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency-order index of each category column (null as index k), learned on all rows."""
    indexed, _ = features.index_categories(read_labelled(spark, data_dir), CATEGORICAL, invalid="keep")
    return indexed.select(KEY, *features.index_names(CATEGORICAL))


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category column's values with row counts and assigned indexes."""
    return features.category_vocabulary(read_labelled(spark, data_dir), CATEGORICAL)


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """k indicator slots per category column; null (index k) is all zeros."""
    indexed, _ = features.index_categories(read_labelled(spark, data_dir), CATEGORICAL, invalid="keep")
    encoded = features.one_hot(indexed, features.index_names(CATEGORICAL), features.one_hot_names(CATEGORICAL))
    return encoded.select(KEY, *[features.as_array(c).alias(c) for c in features.one_hot_names(CATEGORICAL)])


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model feature vector of every row: numbers, indexes, indicator blocks."""
    labelled = read_labelled(spark, data_dir)
    encoder = features.fit_encoders(labelled, NUMERIC, CATEGORICAL)
    encoded = features.encode(encoder, labelled, NUMERIC)
    return encoded.select(KEY, LABEL, features.as_array("features").alias("features"))


def encoded_features(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Balanced, split rows encoded with encoders learned on the training rows; both sets stored."""
    prepared = prepare(read_labelled(spark, data_dir), seed=seed)
    rows = prepared.train.unionByName(prepared.test)
    return rows.select(KEY, "split", LABEL, features.as_array("features").alias("features"))


def _family_job(spark: SparkSession, data_dir: str, presets: list[models.Preset], with_score: bool) -> DataFrame:
    prepared = prepare(read_labelled(spark, data_dir))
    return _preset_rows(prepared, presets, with_score)


def fit_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions of the two random-forest presets on the test rows."""
    return _family_job(spark, data_dir, models.presets_of("random_forest"), with_score=False)


def fit_linear_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions of the two linear SVM presets on the test rows."""
    return _family_job(spark, data_dir, models.presets_of("linear_svm"), with_score=False)


def fit_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores and cut predictions of the two regression-tree presets on the test rows."""
    return _family_job(spark, data_dir, models.presets_of("decision_tree"), with_score=True)


def fit_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores and cut predictions of the two boosted-tree presets on the test rows."""
    return _family_job(spark, data_dir, models.presets_of("boosted_trees"), with_score=True)


def fit_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions of the two logistic presets and a lightly regularised one on the test rows."""
    return _family_job(spark, data_dir, models.presets_of("logistic") + [models.LIGHT_LOGISTIC], with_score=False)


def score_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions of the ten-tree forest for every test row, none added or lost."""
    return _family_job(spark, data_dir, [models.PRESETS_BY_NAME["rf_1"]], with_score=False)


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test error of the ten presets on one shared balanced 70/30 split."""
    return compare_presets(read_labelled(spark, data_dir))


def compare_models_natural_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test error of the ten presets when only training rows are balanced."""
    return compare_presets(read_labelled(spark, data_dir), balance_on="train")


def fit_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions of a naive Bayes model of all six predictors on the test rows."""
    rows = store_split(balanced_marked(read_labelled(spark, data_dir)), work_path(spark, "split"))
    model = naive_bayes.fit_naive_bayes(rows.where(F.col("split") == "train"), LABEL, NUMERIC, CATEGORICAL)
    scored = naive_bayes.score_naive_bayes(model, rows.where(F.col("split") == "test"))
    return scored.select(KEY, F.lit("nb_1").alias("preset"), LABEL, "prediction")


def fit_perceptron(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions of a neural network with one hidden layer on the test rows."""
    prepared = prepare(read_labelled(spark, data_dir))
    model = models.fit_perceptron(spread_by_key(prepared.train, KEY), LABEL)
    return models.score_rows(model, prepared.test).select(KEY, F.lit("mlp_1").alias("preset"), LABEL, "prediction")
