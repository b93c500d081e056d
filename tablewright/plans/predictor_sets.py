"""Would other columns of the wide file, or more of them, predict the class better?

All sets of predictors share one balanced split.  Columns are chosen, encoders
learned and models trained on its training lines alone.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators import models, predictor_choice
from tablewright.plans import classification, contact
from tablewright.session import work_path
from tablewright.sources import wide

PRESET = "rf_2"
_DECLARED = r"^@attribute\s+(\S+)\s+(integer|real)"


def number_columns(header: DataFrame) -> set[str]:
    """Names that the header declares as integers or reals; all other columns hold categories."""
    declared = header.select(F.regexp_extract("line", _DECLARED, 1).alias("name")).where("name != ''")
    return {r.name for r in declared.collect()}  # the header has a fixed size


def _value(position: int, number: bool) -> Column:
    """One field as a number or text; missing marks, and text where a number belongs, become null."""
    text = F.trim(F.get("fields", F.lit(position)))
    return text.try_cast("double") if number else F.when(~text.isin("", "?"), text)


def wrong_predictions(split: DataFrame, positions: list[int], numbers: set[int], seed: int = classification.SEED) -> DataFrame:
    """``n`` test lines and ``n_wrong`` among them for a model that sees the columns at ``positions``.

    ``split`` has ``line_id``, ``fields``, ``class`` and ``split``.  Columns are
    named by position, as names in the header may hold any character.
    """
    numeric = [f"c{k}" for k in positions if k in numbers]
    categorical = [f"c{k}" for k in positions if k not in numbers]
    rows = split.select("line_id", "split", "class", *(_value(k, k in numbers).alias(f"c{k}") for k in positions))
    # A not-a-number value has no place in a tree's ranges.
    rows = rows.select("line_id", "split", "class", *(F.when(~F.isnan(c), F.col(c)).alias(c) for c in numeric), *categorical)
    prepared = classification.encode_split(rows, "line_id", "class", numeric, categorical)
    scored = classification.predictions(prepared, [models.PRESETS_BY_NAME[PRESET]], seed)
    wrong = F.count_if(F.coalesce(F.col("prediction") != F.col("class"), F.lit(True)))
    return scored.agg(F.count(F.lit(1)).alias("n"), wrong.alias("n_wrong"))


def compare_sets(lines: DataFrame, header: DataFrame, preset_names: list[str], seed: int = classification.SEED) -> DataFrame:
    """Test error of one forest for three sets of predictors: the usual ones, as many chosen anew, and all.

    Lines whose class is neither 0 nor 1 are left out.
    """
    names = wide.header_names(header)
    declared = number_columns(header)
    numbers = {k for k, name in enumerate(names) if name in declared}
    label = wide.resolve_positions(names, [wide.LABEL_NAME])[0]
    # The class is compared as text: "1.0" is no class.
    text = F.trim(F.get(wide.line_fields(), F.lit(label)))
    labelled = lines.select("line_id", "line", F.when(text.isin("0", "1"), text.cast("int")).alias("class"))
    split = classification.store_split(classification.balanced_marked(labelled, "line_id", "class", seed), work_path(lines.sparkSession, "split"))

    chosen = predictor_choice.choose_columns(split.where("split = 'train'"), names, label, len(preset_names))
    sets = {
        "six": wide.resolve_positions(names, preset_names),
        "chosen": [r.position for r in chosen.collect()],  # one row for each chosen column
        "all": [k for k in range(len(names)) if k != label],
    }
    fields = split.withColumn("fields", wide.line_fields())
    found = [
        wrong_predictions(fields, positions, numbers, seed).select(F.lit(name).alias("predictor_set"), F.lit(len(positions)).alias("n_predictors"), "n", "n_wrong")
        for name, positions in sets.items()
    ]
    return reduce(DataFrame.unionByName, found).withColumn("test_error", F.try_divide("n_wrong", "n"))


def compare_predictor_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether other or more columns of the wide file than the six usual predictors lower the test error."""
    return compare_sets(contact.read_contact_lines(spark, data_dir), contact.read_header(spark, data_dir), contact.EXTRACTED_COLUMNS[:-1])
