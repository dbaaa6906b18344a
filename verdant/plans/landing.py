"""Jobs over the landed CSV files: strict loads, quarantine, validation.

A strict load rejects a whole file when any of its lines is bad and reports
the file with its first bad line; a quarantining load keeps the good lines
of every file and sets the bad ones aside with their fault. The rules are
in :mod:`verdant.sources.landed_csv`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from verdant.plans import sales, scores, trees
from verdant.session import run_folder
from verdant.sources import landed_csv as lc
from verdant.sources.tables import read_table


def _csv_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "csv_files")


def load(csv_files: DataFrame, kind: lc.CsvKind, out: str | None = None,
         keep_good_lines: bool = False) -> lc.LoadedTables:
    """Write the tables of a load of one kind of file under ``out``, and return them.

    They are the typed rows, the rejected files with their first bad line, and the
    bad lines with their fault; see :meth:`StrictLoad.write`. ``out`` defaults to a
    new folder under the session's checkpoint root.
    """
    return lc.strict_load(csv_files, kind).write(
        out or run_folder(csv_files.sparkSession, f"{kind.name}_load"), keep_good_lines=keep_good_lines)


def sales_orders_csv_load_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Load landed order files that hold no bad line; returns the typed rows."""
    return load(_csv_files(spark, folder), lc.ORDERS, out).rows


def sales_orders_csv_quarantine_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Load the good lines of all landed order files; returns the bad ones with their fault."""
    return load(_csv_files(spark, folder), lc.ORDERS, out, keep_good_lines=True).quarantine


def student_scores_csv_load_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Load landed score files that hold no bad line; returns the typed rows."""
    return load(_csv_files(spark, folder), lc.SCORES, out).rows


def student_scores_csv_quarantine_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Load the good lines of all landed score files; returns the bad ones with their fault."""
    return load(_csv_files(spark, folder), lc.SCORES, out, keep_good_lines=True).quarantine


def trees_csv_load_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Load landed tree files without a bad line; returns the 14 text fields of every line."""
    return load(_csv_files(spark, folder), lc.TREES, out).rows


def csv_file_validation_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed file: whether it passes the strict read and where it first fails."""
    return lc.file_status(_csv_files(spark, folder))


def csv_fault_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Bad landed lines and files per file kind and fault."""
    return lc.fault_counts(_csv_files(spark, folder))


def vendor_quantities_from_csv_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Customer-vendor totals over the good lines of landed order files; bad ones are quarantined."""
    orders = load(_csv_files(spark, folder), lc.ORDERS, out, keep_good_lines=True).rows
    return sales.vendor_quantities(orders, read_table(spark, folder, "product_vendors"))


def student_totals_from_csv(csv_files: DataFrame) -> DataFrame:
    """Total score per good line of landed score files."""
    rows = lc.strict_load(csv_files, lc.SCORES).good_rows
    return rows.select("file_name", "line_no", *scores.SCORE_COLUMNS,
                       scores.total_score().alias("total_score"))


def student_totals_from_csv_job(spark: SparkSession, folder: str) -> DataFrame:
    """``student_totals_from_csv`` over the landed files of ``folder``."""
    return student_totals_from_csv(_csv_files(spark, folder))


def tree_inventory_from_csv_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write id, common name, age and address per good landed tree line, and their count; returns the listing."""
    rows = lc.strict_load(_csv_files(spark, folder), lc.TREES).good_rows
    return trees.write_inventory(rows.select("file_name", "line_no", *trees.INVENTORY_COLUMNS),
                                 out or run_folder(spark, "landed_tree_inventory")).listing


# The same results stated in SQL over the tables, used to check the jobs ----
#
# Lines are split on commas and the pieces re-joined while their running
# quote count is odd (a comma inside quotes); a quote is kept only when it is
# inside quotes and followed by another quote (an escaped quote).

_CSV_CHECKED = r'''
WITH lines AS (
  SELECT file_name, line_no, line,
         regexp_extract(file_name, '^landing/([^/]+)/', 1) AS kind,
         CASE WHEN suffix(line, chr(13)) THEN line[1:-2] ELSE line END AS t
  FROM csv_files
), marked AS (
  SELECT *, kind IN ('sales_orders', 'student_scores') AND line_no = 1 AS is_header,
         string_split(t, ',') AS pieces
  FROM lines
), counted AS (
  SELECT *, [length(p) - length(replace(p, '"', '')) FOR p IN pieces] AS qc FROM marked
), ended AS (
  SELECT *, [i FOR i IN range(1, len(pieces) + 1)
             IF list_sum(qc[1:i]) % 2 = 0 OR i = len(pieces)] AS ends
  FROM counted
), raw AS (
  SELECT *, [array_to_string(pieces[(CASE WHEN j = 1 THEN 1 ELSE ends[j - 1] + 1 END):ends[j]], ',')
             FOR j IN range(1, len(ends) + 1)] AS raw_fields
  FROM ended
), fields AS (
  SELECT file_name, line_no, line, kind, is_header, t,
         [array_to_string(list_filter(string_split(f, ''), lambda c, k: c <> '"' OR (
             (length(f[1:k - 1]) - length(replace(f[1:k - 1], '"', ''))) % 2 = 1
             AND f[k + 1:k + 1] = '"')), '')
          FOR f IN raw_fields] AS v
  FROM raw
), checked AS (
  SELECT *, CASE
    WHEN is_header OR kind NOT IN ('sales_orders', 'student_scores', 'trees') THEN NULL
    WHEN t = '' THEN 'blank'
    WHEN len(v) <> CASE kind WHEN 'sales_orders' THEN 7 WHEN 'student_scores' THEN 4 ELSE 14 END
      THEN 'field_count'
    WHEN kind = 'sales_orders' AND (v[1] = '' OR v[5] = '' OR v[6] = '') THEN 'empty_number'
    WHEN kind = 'student_scores' AND (v[3] = '' OR v[4] = '') THEN 'empty_number'
    WHEN kind = 'sales_orders' AND NOT COALESCE(
         regexp_full_match(v[1], '[+-]?[0-9]+') AND TRY_CAST(v[1] AS BIGINT) IS NOT NULL
         AND regexp_full_match(v[5], '[+-]?[0-9]+') AND TRY_CAST(v[5] AS INTEGER) IS NOT NULL
         AND regexp_full_match(v[6], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
         AND isfinite(TRY_CAST(v[6] AS FLOAT)), false) THEN 'bad_number'
    WHEN kind = 'student_scores' AND NOT COALESCE(
         regexp_full_match(v[3], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
         AND regexp_full_match(v[4], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'), false) THEN 'bad_number'
  END AS fault
  FROM fields
), rejected AS (
  SELECT DISTINCT file_name FROM checked WHERE fault IS NOT NULL
), good AS (
  SELECT * FROM checked
  WHERE fault IS NULL AND NOT is_header AND kind IN ('sales_orders', 'student_scores', 'trees')
)
'''

SALES_ORDERS_CSV_QUARANTINE_SQL = _CSV_CHECKED + '''
SELECT file_name, line_no, line, fault FROM checked WHERE kind = 'sales_orders' AND fault IS NOT NULL
'''

STUDENT_SCORES_CSV_QUARANTINE_SQL = _CSV_CHECKED + '''
SELECT file_name, line_no, line, fault FROM checked WHERE kind = 'student_scores' AND fault IS NOT NULL
'''

CSV_FILE_VALIDATION_SQL = _CSV_CHECKED + '''
SELECT file_name, kind, COUNT(*) FILTER (WHERE NOT is_header) AS data_lines,
       COUNT(fault) AS bad_lines, MIN(line_no) FILTER (WHERE fault IS NOT NULL) AS first_bad_line,
       COUNT(fault) = 0 AS accepted
FROM checked GROUP BY file_name, kind
'''

CSV_FAULT_COUNTS_SQL = _CSV_CHECKED + '''
SELECT kind, fault, COUNT(*) AS bad_lines, COUNT(DISTINCT file_name) AS files
FROM checked WHERE fault IS NOT NULL GROUP BY kind, fault
'''

SALES_ORDERS_CSV_LOAD_SQL = _CSV_CHECKED + '''
SELECT file_name, line_no, CAST(v[1] AS BIGINT) AS order_id, v[2] AS customer, v[3] AS product,
       v[4] AS order_date, CAST(v[5] AS INTEGER) AS quantity, CAST(v[6] AS FLOAT) AS rate, v[7] AS tags
FROM good WHERE kind = 'sales_orders' AND file_name NOT IN (SELECT file_name FROM rejected)
'''

STUDENT_SCORES_CSV_LOAD_SQL = _CSV_CHECKED + '''
SELECT file_name, line_no, v[1] AS student, v[2] AS subject,
       CAST(v[3] AS FLOAT) AS class_score, CAST(v[4] AS FLOAT) AS test_score
FROM good WHERE kind = 'student_scores' AND file_name NOT IN (SELECT file_name FROM rejected)
'''

TREES_CSV_LOAD_SQL = _CSV_CHECKED + '''
SELECT file_name, line_no, v[1] AS tree_id, v[2] AS address, v[3] AS town, v[4] AS species,
       v[5] AS species_desc, v[6] AS common_name, v[7] AS age_desc, v[8] AS height, v[9] AS spread,
       v[10] AS trunk, v[11] AS actual_trunk, v[12] AS condition, v[13] AS lat, v[14] AS long
FROM good WHERE kind = 'trees' AND file_name NOT IN (SELECT file_name FROM rejected)
'''

VENDOR_QUANTITIES_FROM_CSV_SQL = _CSV_CHECKED + '''
SELECT g.v[2] AS customer, pv.vendor, CAST(SUM(CAST(g.v[5] AS INTEGER)) AS BIGINT) AS total_quantity
FROM good g JOIN product_vendors pv ON g.v[3] = pv.product
WHERE g.kind = 'sales_orders'
GROUP BY 1, 2
'''

STUDENT_TOTALS_FROM_CSV_SQL = _CSV_CHECKED + '''
SELECT file_name, line_no, v[1] AS student, v[2] AS subject,
       CAST(v[3] AS FLOAT) AS class_score, CAST(v[4] AS FLOAT) AS test_score,
       CAST(CAST(v[3] AS FLOAT) + CAST(v[4] AS FLOAT) AS FLOAT) AS total_score
FROM good WHERE kind = 'student_scores'
'''

TREE_INVENTORY_FROM_CSV_SQL = _CSV_CHECKED + '''
SELECT file_name, line_no, v[1] AS tree_id, v[6] AS common_name, v[7] AS age_desc, v[2] AS address
FROM good WHERE kind = 'trees'
'''
