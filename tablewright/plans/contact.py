"""Wide-file jobs: column names from the sidecar header, line audit, class balance, extraction.

The wide file (``contact_lines``: ``line_id, line``) is headerless comma-
separated text with several hundred fields per line; its header
(``contact_header``: ``line_no, line``) lists the input names on ``@inputs``
lines, the label ``class`` following them.  Names are resolved on the driver
from the small header; the lines are split and projected by the executors
with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators import predictor_choice, wide_lines
from tablewright.sources import csv_files, wide
from tablewright.sources.tables import read_table

HEADER = "contact_header"
LINES = "contact_lines"

# The seven columns the classification job uses, as named in the wide file's header.
EXTRACTED_COLUMNS = ["PredSS_r2_4", "PredSS_r2_3", "PSSM_r1_-4_F", "PredSS_r2", "PSSM_r2_-3_A", "PSSM_r1_4_W", "class"]
# Their declared types; integer text that does not parse after trimming spaces becomes null.
EXTRACTED_TYPES = {
    "PredSS_r2_4": "string",
    "PredSS_r2_3": "string",
    "PSSM_r1_-4_F": "string",
    "PredSS_r2": "int",
    "PSSM_r2_-3_A": "int",
    "PSSM_r1_4_W": "int",
    "class": "int",
}


def read_header(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, HEADER)


def read_contact_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LINES)


# ---------------------------------------------------------------- SQL statements
_HEADER_NAMES_SQL = r"""
WITH marker_lines AS (
  SELECT line_no, string_split(substr(line, 8), ',') AS parts
  FROM contact_header WHERE starts_with(line, '@inputs')
), items AS (
  SELECT line_no, unnest(parts) AS item, generate_subscripts(parts, 1) AS item_no FROM marker_lines
), named AS (
  SELECT line_no, item_no, regexp_replace(item, '^[ \t\r]+|[ \t\r]+$', '', 'g') AS name FROM items
), inputs AS (
  SELECT CAST(row_number() OVER (ORDER BY line_no, item_no) - 1 AS INTEGER) AS position, name
  FROM named WHERE name <> ''
), header_names AS (
  SELECT position, name FROM inputs
  UNION ALL
  SELECT CAST(count(*) AS INTEGER) AS position, 'class' AS name FROM inputs
)
"""

HEADER_COLUMNS_SQL = _HEADER_NAMES_SQL + "SELECT position, name FROM header_names"

_LINE_FIELDS_SQL = r"""
, lines AS (
  SELECT line_id, line,
         CASE WHEN suffix(line, chr(13)) THEN substr(line, 1, length(line) - 1) ELSE line END AS text
  FROM contact_lines
), split_lines AS (
  SELECT line_id, line, text, string_split(text, ',') AS fields FROM lines
)
"""

WIDE_LINE_AUDIT_SQL = _HEADER_NAMES_SQL + _LINE_FIELDS_SQL + r"""
, measured AS (
  SELECT line_id, line, text,
         CASE WHEN text = '' THEN 0 ELSE len(fields) END AS n_fields,
         CASE WHEN text = '' THEN 0 ELSE len(list_filter(fields, lambda f: trim(f) = '?')) END AS n_missing
  FROM split_lines
)
SELECT line_id, CAST(n_fields AS INTEGER) AS n_fields, CAST(n_missing AS INTEGER) AS n_missing,
       CASE WHEN text = '' THEN 'empty'
            WHEN n_fields < (SELECT count(*) FROM header_names) THEN 'short'
            WHEN n_fields > (SELECT count(*) FROM header_names) THEN 'long'
            WHEN n_missing > 0 THEN 'missing'
            ELSE 'ok' END AS status,
       line_id > min(line_id) OVER (PARTITION BY line) AS repeat
FROM measured
"""

WIDE_COLUMN_PROFILE_SQL = _HEADER_NAMES_SQL + _LINE_FIELDS_SQL + r"""
, cells AS (
  SELECT h.position, h.name, coalesce(trim(s.fields[h.position + 1]), '') AS value
  FROM header_names h LEFT JOIN split_lines s ON true
)
SELECT position, name, count_if(value NOT IN ('', '?')) AS n_values, count_if(value = '?') AS n_missing,
       count_if(value = '') AS n_absent, count(DISTINCT value) FILTER (WHERE value NOT IN ('', '?')) AS n_distinct
FROM cells GROUP BY position, name
"""

RANK_PREDICTORS_SQL = _HEADER_NAMES_SQL + _LINE_FIELDS_SQL + r"""
, cells AS (
  SELECT h.position, trim(s.fields[h.position + 1]) AS value,
         trim(s.fields[(SELECT position FROM header_names WHERE name = 'class') + 1]) AS label
  FROM inputs h, split_lines s
), per_value AS (
  SELECT position, value, count(*) AS n_v, avg(CAST(label = '1' AS INTEGER)) AS p_v
  FROM cells WHERE label IN ('0', '1') AND value NOT IN ('', '?') GROUP BY position, value
), per_column AS (
  SELECT position, sum(n_v) AS n, count(*) AS k, sum(n_v * p_v) / sum(n_v) AS p FROM per_value GROUP BY position
), strengths AS (
  SELECT position, any_value(n) AS n, any_value(k) AS k,
         CASE WHEN any_value(p) > 1e-12 AND any_value(p) < 1 - 1e-12
              THEN round(sum(n_v * (p_v - p) * (p_v - p)) / any_value(n * p * (1 - p)) - any_value((k - 1) / (n - 1)), 9)
         END AS strength
  FROM per_value JOIN per_column USING (position) GROUP BY position
)
SELECT position, name, CAST(coalesce(n, 0) AS BIGINT) AS n, coalesce(k, 0) AS n_distinct, strength,
       CASE WHEN strength IS NOT NULL THEN CAST(rank() OVER (ORDER BY strength DESC NULLS LAST) AS INTEGER) END AS rank
FROM inputs LEFT JOIN strengths USING (position)
"""

WIDE_CLASS_RATIO_SQL = _HEADER_NAMES_SQL + _LINE_FIELDS_SQL + r"""
, labels AS (
  SELECT trim(fields[(SELECT position FROM header_names WHERE name = 'class') + 1]) AS label FROM split_lines
)
SELECT count_if(label = '1') AS ones, count_if(label = '0') AS zeros,
       count(*) - count_if(label = '1') - count_if(label = '0') AS other,
       CASE WHEN count_if(label = '0') = 0 THEN NULL
            ELSE CAST(count_if(label = '1') AS DOUBLE) / count_if(label = '0') END AS ratio
FROM labels
"""


EXTRACT_COLUMNS_SQL = _HEADER_NAMES_SQL + _LINE_FIELDS_SQL + "SELECT " + ", ".join(
    f"fields[(SELECT position FROM header_names WHERE name = '{name}') + 1] AS \"{name}\""
    for name in EXTRACTED_COLUMNS
) + " FROM split_lines"


# ---------------------------------------------------------------- jobs
def header_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(position, name)`` of every wide-file column in file order, the label last."""
    header = read_header(spark, data_dir)
    wide.header_names(header)  # fails early when the header has no @inputs line
    return wide.header_columns(header)


def wide_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Width, missing marks, status and repeat flag of every wide-file line."""
    names = wide.header_names(read_header(spark, data_dir))
    return wide_lines.audit_lines(read_contact_lines(spark, data_dir), len(names))


def wide_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values, missing marks, absent fields and distinct values of every wide-file column."""
    return wide_lines.profile_columns(read_contact_lines(spark, data_dir), header_columns(spark, data_dir))


def rank_predictors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every input column of the wide file ranked by how much its values tell about the class."""
    names = wide.header_names(read_header(spark, data_dir))
    class_pos = wide.resolve_positions(names, [wide.LABEL_NAME])[0]
    inputs = header_columns(spark, data_dir).where(F.col("position") != class_pos)
    return wide_lines.predictor_strengths(read_contact_lines(spark, data_dir), inputs, class_pos)


def choose_predictors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six columns of the wide file that together tell much about the class without repeating each other."""
    names = wide.header_names(read_header(spark, data_dir))
    class_pos = wide.resolve_positions(names, [wide.LABEL_NAME])[0]
    return predictor_choice.choose_columns(read_contact_lines(spark, data_dir), names, class_pos)


def wide_class_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of class 1 and 0, all other lines, and the ratio of ones to zeros."""
    names = wide.header_names(read_header(spark, data_dir))
    class_pos = wide.resolve_positions(names, [wide.LABEL_NAME])[0]
    return wide_lines.class_counts(read_contact_lines(spark, data_dir), class_pos)


def typed_columns(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast extracted text to declared types; integers are parsed after trimming spaces, else null."""
    out = []
    for name in df.columns:
        kind = types.get(name)
        col = F.col(f"`{name}`")
        if kind in (None, "string"):
            out.append(col)
        else:
            out.append(F.expr(f"try_cast(trim(`{name}`) AS {kind})").alias(name))
    return df.select(*out)


def extract_rows(lines: DataFrame, header: DataFrame, names: list[str], keep: list[str] | None = None) -> DataFrame:
    """The requested columns of the wide file, resolved through its header, as text."""
    return wide.read_wide(lines, wide.header_names(header), names, keep=keep)


def extract_columns(
    spark: SparkSession, data_path: str, header_path: str, names: list[str], out: str
) -> DataFrame:
    """Read a headerless wide text file and its header file, keep ``names``, write them as headed CSV.

    One scan-project-write stage: each task splits its lines, keeps the
    requested fields and writes its own part file.  Returns the written rows
    read back with their declared text schema.
    """
    header = wide.read_header_text(spark, header_path)
    lines = wide.read_lines(spark, data_path)
    rows = extract_rows(lines, header, names)
    csv_files.write_csv(rows, out)
    return csv_files.read_csv_exact(spark, out, rows.schema)


def extracted_labelled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven classification columns keyed by ``line_id``, typed, lines without a 0/1 class dropped."""
    rows = extract_rows(
        read_contact_lines(spark, data_dir), read_header(spark, data_dir), EXTRACTED_COLUMNS, keep=["line_id"]
    )
    typed = typed_columns(rows, EXTRACTED_TYPES)
    return typed.where(F.col("class").isin(0, 1))


def extract_and_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """From the raw wide file: extract and type the seven columns, then compare the ten presets."""
    from tablewright.plans import classification

    rows = extracted_labelled_rows(spark, data_dir)
    numeric = [c for c in EXTRACTED_COLUMNS[:-1] if EXTRACTED_TYPES[c] == "int"]
    categorical = [c for c in EXTRACTED_COLUMNS[:-1] if EXTRACTED_TYPES[c] == "string"]
    return classification.compare_presets(rows, key="line_id", label="class", numeric=numeric, categorical=categorical)


def extract_columns_table(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Extract the seven classification columns from the stored wide file, write them as headed CSV, read back.

    Values follow their names (not their file order); short lines give nulls.
    """
    from tablewright.session import work_path

    rows = extract_rows(read_contact_lines(spark, data_dir), read_header(spark, data_dir), EXTRACTED_COLUMNS)
    out = out or work_path(spark, "extracted_columns")
    csv_files.write_csv(rows, out)
    return csv_files.read_csv_exact(spark, out, rows.schema)
