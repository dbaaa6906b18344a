"""Strict ingestion of landed CSV files stored one physical line per row.

The landing area is the ``csv_files`` table: ``file_name``, ``line_no`` and
the ``line`` text. The folder after ``landing/`` names the kind of file and
so its fixed schema, bound by position and never by header name:

* ``sales_orders``: 7 fields, header line skipped; ID bigint, Quantity int
  and Rate float must be decimal numbers within range.
* ``student_scores``: 4 fields, header line skipped; both scores must be
  decimal numbers (large values are fine).
* ``trees``: 14 text fields, nothing skipped (a header line is data).

Parsing rules: a trailing carriage return is dropped; fields split on commas
outside double quotes; quotes are removed and a doubled quote inside quotes
is one quote. A bad line gets the first fault that applies: ``blank``
(empty line), ``field_count``, ``empty_number``, ``bad_number``.

Everything is column expressions, so each line is checked inside generated
code. Lines without a quote (nearly all) take a plain split; only quoted
lines use the parity-aware split. Per-file results are small aggregates
joined back to the lines; Spark broadcasts them when their measured size
allows, and otherwise splits a file holding a third of all lines across
tasks with its adaptive skew handling.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdant.sources.tables import TREE_COLUMNS

# A comma outside quotes has an even number of quotes before it: that is an
# even number after it when the line's quote count is even, odd when the
# line ends inside an unterminated quote.
_SPLIT_EVEN_LINE = r',(?=(?:[^"]*+"[^"]*+")*+[^"]*+\z)'
_SPLIT_ODD_LINE = r',(?=[^"]*+"(?:[^"]*+"[^"]*+")*+[^"]*+\z)'
# A field that is one well-formed quoted value.
_QUOTED_FIELD = r'\A"(?:[^"]|"")*"\z'
# A doubled quote followed by an odd (resp. even) number of quotes, kept as
# one quote; or any other quote, dropped.
_ESCAPED_PAIR_EVEN = r'"(")(?=[^"]*+"(?:[^"]*+"[^"]*+")*+[^"]*+\z)|"'
_ESCAPED_PAIR_ODD = r'"(")(?=(?:[^"]*+"[^"]*+")*+[^"]*+\z)|"'
_INT_TEXT = r"\A[+-]?[0-9]+\z"
_DECIMAL_TEXT = r"\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)\z"

FAULTS = ["blank", "field_count", "empty_number", "bad_number"]


@dataclass(frozen=True)
class CsvKind:
    """The fixed layout of one kind of landed file."""

    name: str
    columns: list[str]
    numbers: dict[str, str] = field(default_factory=dict)
    header: bool = True
    check_range: bool = True
    # An empty number reads as null instead of being a fault.
    empty_numbers: bool = False

    @property
    def prefix(self) -> str:
        return f"landing/{self.name}/"


ORDERS = CsvKind(
    "sales_orders",
    ["order_id", "customer", "product", "order_date", "quantity", "rate", "tags"],
    {"order_id": "bigint", "quantity": "int", "rate": "float"})
SCORES = CsvKind(
    "student_scores",
    ["student", "subject", "class_score", "test_score"],
    {"class_score": "float", "test_score": "float"},
    check_range=False)
TREES = CsvKind("trees", list(TREE_COLUMNS), {}, header=False)

KINDS = {k.name: k for k in (ORDERS, SCORES, TREES)}


def kind_of(file_name: Column) -> Column:
    """The folder after ``landing/``: the kind of a landed file."""
    return F.regexp_extract(file_name, r"^landing/([^/]+)/", 1)


def without_cr(line: Column) -> Column:
    """The line with one trailing carriage return dropped."""
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


# Marks the commas that separate fields of a quoted line before a plain split.
_MARK = "\u0000"


def split_fields(line: Column) -> Column:
    """Raw fields of a line, split on commas outside double quotes.

    Quoted lines first get their separating commas replaced by a marker
    character (a regex compiled once per task), then split on that single
    character, which needs no regex at all. A line that already holds the
    marker character is split with the regex directly.
    """
    even = quote_count(line) % 2 == 0
    marked = F.when(even, F.regexp_replace(line, _SPLIT_EVEN_LINE, _MARK)).otherwise(
        F.regexp_replace(line, _SPLIT_ODD_LINE, _MARK))
    return (F.when(F.instr(line, '"') == 0, F.split(line, ",", -1))
            .when(F.instr(line, _MARK) == 0, F.split(marked, _MARK, -1))
            .when(even, F.split(line, _SPLIT_EVEN_LINE, -1))
            .otherwise(F.split(line, _SPLIT_ODD_LINE, -1)))


def quote_count(text: Column) -> Column:
    """Number of double-quote characters in ``text``."""
    return F.length(text) - F.length(F.replace(text, F.lit('"'), F.lit("")))


def unquote(raw: Column) -> Column:
    """A raw field's value: quotes removed, a doubled quote inside quotes kept once.

    A quote is inside quotes when an odd number of quotes precede it. So a
    pair ``""`` is an escaped quote exactly when the number of quotes after
    it has the right parity (odd for a field with an even quote count, even
    for an unterminated one); every other quote opens or closes and is
    dropped. One ``regexp_replace`` applies that rule left to right.
    """
    return (F.when(F.instr(raw, '"') == 0, raw)
            .when(raw.rlike(_QUOTED_FIELD),
                  F.replace(raw.substr(F.lit(2), F.length(raw) - 2), F.lit('""'), F.lit('"')))
            .when(quote_count(raw) % 2 == 0, F.regexp_replace(raw, _ESCAPED_PAIR_EVEN, "$1"))
            .otherwise(F.regexp_replace(raw, _ESCAPED_PAIR_ODD, "$1")))


def field_at(raw: Column, index: int) -> Column:
    """The 0-based ``index``-th raw field, null when the line is shorter."""
    return F.try_element_at(raw, F.lit(index + 1))


def _number_ok(text: Column, spark_type: str, check_range: bool) -> Column:
    pattern = _INT_TEXT if spark_type in ("int", "bigint", "smallint") else _DECIMAL_TEXT
    ok = text.rlike(pattern)
    if check_range:
        value = text.try_cast(spark_type)
        ok = ok & value.isNotNull()
        if spark_type in ("float", "double"):
            ok = ok & ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")).cast(spark_type))
    return ok


def _fault(kind: CsvKind, line: Column, raw: Column, numbers: Column) -> Column:
    """The first fault of a line of ``kind``.

    ``numbers`` holds the unquoted texts of the kind's numeric fields, in
    the order of ``kind.numbers``.
    """
    fault = (F.when(line == "", F.lit("blank"))
             .when(F.size(raw) != len(kind.columns), F.lit("field_count")))
    if kind.numbers:
        texts = [(F.try_element_at(numbers, F.lit(j + 1)), t)
                 for j, t in enumerate(kind.numbers.values())]
        any_empty = F.lit(False)
        all_ok = F.lit(True)
        for text, t in texts:
            ok = _number_ok(text, t, kind.check_range)
            if kind.empty_numbers:
                ok = (text == "") | ok
            else:
                any_empty = any_empty | (text == "")
            all_ok = all_ok & ok
        fault = fault.when(any_empty, F.lit("empty_number")).when(~all_ok, F.lit("bad_number"))
    return fault


def annotate_lines(lines: DataFrame, kinds: list[CsvKind]) -> DataFrame:
    """Add ``kind``, ``is_header``, ``raw_fields`` and ``fault`` to landed lines.

    Header lines (line 1 of kinds with a header) and lines of other kinds
    are kept, with a null fault.

    Plan shape: the split runs once per line inside a one-row generator; a
    projection then unquotes the numeric fields once; a second one-row
    generator derives the fault from those. Filters on the fault stay above
    that generator, so the optimizer cannot copy the parse and the checks
    into every predicate.
    """
    header_kinds = [k.name for k in kinds if k.header]
    kind = F.col("kind") if "kind" in lines.columns else kind_of(F.col("file_name"))
    text = without_cr(F.col("line"))
    is_header = kind.isin(header_kinds) & (F.col("line_no") == 1)
    parsed = F.inline(F.array(F.struct(kind.alias("kind"), is_header.alias("is_header"),
                                       text.alias("_text"), split_fields(text).alias("raw_fields"))))
    keep = [c for c in lines.columns if c not in ("kind", "is_header", "raw_fields", "fault", "_text")]
    lines = lines.select(*keep, parsed)
    raw = F.col("raw_fields")
    nums = None
    for k in kinds:
        if not k.numbers:
            continue
        cond = (F.col("kind") == k.name) & (F.size(raw) == len(k.columns))
        texts = F.array(*[unquote(field_at(raw, k.columns.index(c))) for c in k.numbers])
        nums = F.when(cond, texts) if nums is None else nums.when(cond, texts)
    nums = (nums if nums is not None else F.lit(None)).cast("array<string>")
    lines = lines.withColumn("_nums", nums)
    fault = None
    for k in kinds:
        expr = _fault(k, F.col("_text"), raw, F.col("_nums"))
        cond = (F.col("kind") == k.name) & ~F.col("is_header")
        fault = F.when(cond, expr) if fault is None else fault.when(cond, expr)
    keep = [c for c in lines.columns if c not in ("_text", "_nums")]
    return lines.select(*keep, F.inline(F.array(F.struct(fault.alias("fault")))))


def checked_lines(csv_files: DataFrame, kinds: list[CsvKind] | None = None) -> DataFrame:
    """Every data line of the given kinds with its raw fields and fault.

    Columns: ``file_name, line_no, line, kind, raw_fields, fault``; ``fault``
    is null for a good line. ``line`` is the original text, carriage return
    included. Header lines of kinds with a header are left out.
    """
    kinds = kinds or list(KINDS.values())
    if "kind" in csv_files.columns:
        scope = F.col("kind").isin([k.name for k in kinds])
    elif len(kinds) == 1:
        scope = F.col("file_name").startswith(kinds[0].prefix)
    else:
        scope = kind_of(F.col("file_name")).isin([k.name for k in kinds])
    return (annotate_lines(csv_files.where(scope), kinds).where(~F.col("is_header"))
            .select("file_name", "line_no", "line", "kind", "raw_fields", "fault"))


def _typed_columns(raw: Column, kind: CsvKind) -> list[Column]:
    cols = []
    for i, name in enumerate(kind.columns):
        value = unquote(field_at(raw, i))
        if name in kind.numbers:
            if kind.empty_numbers:
                value = F.nullif(value, F.lit(""))
            value = value.cast(kind.numbers[name])
        cols.append(value.alias(name))
    return cols


def typed_rows(checked: DataFrame, kind: CsvKind) -> DataFrame:
    """Good lines of one kind as typed rows: ``file_name, line_no`` then the columns."""
    good = checked.where(F.col("fault").isNull() & (F.col("kind") == kind.name))
    return good.select("file_name", "line_no", *_typed_columns(F.col("raw_fields"), kind))


def _accepted_rows(csv_files: DataFrame, rejected: DataFrame, kind: CsvKind) -> DataFrame:
    """Typed rows of the files not in ``rejected``.

    Lines of rejected files are dropped before any parsing, and the lines
    left are all good, so they are only split and cast, not checked again.
    """
    scope = (F.col("kind") == kind.name) if "kind" in csv_files.columns \
        else F.col("file_name").startswith(kind.prefix)
    lines = (csv_files.where(scope)
             .join(rejected.select("file_name"), "file_name", "left_anti"))
    if kind.header:
        lines = lines.where(F.col("line_no") != 1)
    raw = split_fields(without_cr(F.col("line")))
    return lines.select("file_name", "line_no", *_typed_columns(raw, kind))


def quarantine(checked: DataFrame) -> DataFrame:
    """Bad lines with their fault: ``file_name, line_no, line, fault``."""
    return checked.where(F.col("fault").isNotNull()).select("file_name", "line_no", "line", "fault")


def file_status(csv_files: DataFrame, kinds: list[CsvKind] | None = None) -> DataFrame:
    """Per landed file: kind, data lines checked, bad lines, first bad line, accepted.

    Every file appears, also one holding only its header line.
    """
    lines = annotate_lines(csv_files, kinds or list(KINDS.values()))
    bad = F.col("fault").isNotNull()
    return (lines.groupBy("file_name", "kind")
            .agg(F.count(F.when(~F.col("is_header"), True)).alias("data_lines"),
                 F.count(F.when(bad, True)).alias("bad_lines"),
                 F.min(F.when(bad, F.col("line_no"))).alias("first_bad_line"))
            .withColumn("accepted", F.col("bad_lines") == 0)
            .select("file_name", "kind", "data_lines", "bad_lines", "first_bad_line", "accepted"))


@dataclass
class LoadedTables:
    """The tables that a load wrote: typed rows, rejected files and bad lines."""

    rows: DataFrame
    rejected: DataFrame
    quarantine: DataFrame


@dataclass
class StrictLoad:
    """Outcome of a strict read of one kind of landed file.

    ``rows``: typed rows of files without a bad line. ``good_rows``: typed
    rows of every good line, for loads that quarantine instead of failing.
    ``rejected``: files with a bad line and their first bad line number.
    ``quarantine``: every bad line with its fault.
    """

    kind: CsvKind
    rows: DataFrame
    good_rows: DataFrame
    rejected: DataFrame
    quarantine: DataFrame
    checked: DataFrame | None = None

    def write(self, folder: str, mode: str = "errorifexists", keep_good_lines: bool = False) -> LoadedTables:
        """Write the typed table, rejected files and quarantined lines; return them as written.

        The typed table ``folder/<kind>`` holds the lines of files without a
        bad line (a strict load) or, with ``keep_good_lines``, every good
        line of every file (a quarantining load). The checked lines are
        written once to ``folder/<kind>_checked`` and the three tables are
        derived from that written table, so every line is parsed and checked
        once, and a lost executor re-reads the staged lines instead of
        parsing them again.
        """
        name = self.kind.name
        staged = f"{folder}/{name}_checked"

        def table(df: DataFrame, path: str) -> DataFrame:
            df.write.mode(mode).parquet(path)
            return df.sparkSession.read.schema(df.schema).parquet(path)

        checked = table(self.checked, staged)
        rejected = (checked.where(F.col("fault").isNotNull())
                    .groupBy("file_name").agg(F.min("line_no").alias("first_bad_line")))
        rows = typed_rows(checked, self.kind)
        if not keep_good_lines:
            rows = rows.join(rejected.select("file_name"), "file_name", "left_anti")
        return LoadedTables(table(rows, f"{folder}/{name}"), table(rejected, f"{folder}/{name}_rejected_files"),
                            table(quarantine(checked), f"{folder}/{name}_quarantine"))


def strict_load(csv_files: DataFrame, kind: CsvKind) -> StrictLoad:
    """Strictly read one kind of landed file; see :class:`StrictLoad`."""
    checked = checked_lines(csv_files, [kind])
    rejected = (checked.where(F.col("fault").isNotNull())
                .groupBy("file_name").agg(F.min("line_no").alias("first_bad_line")))
    good = typed_rows(checked, kind)
    rows = _accepted_rows(csv_files, rejected, kind)
    return StrictLoad(kind, rows, good, rejected, quarantine(checked), checked)


def fault_counts(csv_files: DataFrame) -> DataFrame:
    """Bad lines and files per (kind, fault) over all landed files."""
    bad = checked_lines(csv_files).where(F.col("fault").isNotNull())
    return (bad.groupBy("kind", "fault")
            .agg(F.count(F.lit(1)).alias("bad_lines"),
                 F.countDistinct("file_name").alias("files")))
