"""Salary jobs over a GBK-encoded job-posting export stored as a line table.

Each row holds one line's raw GBK bytes (file, byte_offset, value).  The
first line of every file is a header.  A record is split on every comma
after deleting every double quote, so a quoted comma shifts later fields,
exactly as the original export consumers did.  Field 13 is the salary text
(``15k-25k``) and field 14 the required experience (``3-5年``).

A line is accepted by the salary jobs when it has at least 15 fields, its
salary text starts with an ASCII digit 1-9, its experience does not mention
months (月), and the salary lower bound parses and is at least 12.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.functions.text import REPLACEMENT_CHAR, parse_int32
from recordflow.operators.aggregates import int_div
from recordflow.operators.ordering import carry_forward, ranked
from recordflow.operators.records import extract_delimited, group_lines
from recordflow.sinks.text import formatted_line, write_rejects, write_sorted_lines
from recordflow.sources.lines import decode_line_table, number_lines, read_job_lines, read_table, skip_header

POSTING_TABLE = "posting_lines"
SALARY_FIELD = 13
EXPERIENCE_FIELD = 14
MIN_FIELDS = 15
MIN_SALARY = 12
# experience texts holding this character are counted in months and rejected
MONTHS_MARK = "月"
# lines rejected for these reasons take the last accepted salary where it is carried forward
CARRIED_REASONS = ["unparsable_salary", "below_minimum"]


def salary_lower_bound_expr(text) -> F.Column:
    """Integer before the first ``-`` of a salary range, ASCII letters removed.

    ``15k-25k`` gives 15, ``8000-16000元`` gives 8000; ``25k以上``, ``8.5k-16k``
    and `` 8k-16k`` give null.
    """
    head = F.substring_index(text, "-", 1)
    return parse_int32(F.regexp_replace(head, "[A-Za-z]", ""))


def parse_postings(lines: DataFrame) -> DataFrame:
    """Decode, split and classify every non-header line.

    Adds ``text, n_fields, salary_text, work_year, salary, reason``; ``reason``
    is null for an accepted line, else the first rule it fails.
    """
    decoded = decode_line_table(skip_header(lines), "GBK")
    parsed = extract_delimited(decoded, "text", {
        "title": 1,
        "city": 3,
        "industry": 5,
        "company_size": 6,
        "education": 8,
        "salary_text": SALARY_FIELD,
        "work_year": EXPERIENCE_FIELD,
    }, ",", strip_quotes=True).withColumn("salary", salary_lower_bound_expr(F.col("salary_text")))
    reason = (
        F.when(F.col("n_fields") < MIN_FIELDS, F.lit("too_few_fields"))
        .when(~F.col("salary_text").rlike("^[1-9]"), F.lit("no_leading_digit"))
        .when(F.col("work_year").contains(MONTHS_MARK), F.lit("months_experience"))
        .when(F.col("salary").isNull(), F.lit("unparsable_salary"))
        .when(F.col("salary") < MIN_SALARY, F.lit("below_minimum"))
    )
    return parsed.withColumn("reason", reason)


def accepted_postings(lines: DataFrame) -> DataFrame:
    """``file, byte_offset, work_year, salary`` of every accepted line."""
    return parse_postings(lines).where(F.col("reason").isNull()).select(
        "file", "byte_offset", "work_year", "salary"
    )


def _levels(pairs: DataFrame) -> DataFrame:
    distinct = pairs.select("work_year", "salary").distinct()
    return ranked(distinct, F.col("work_year").desc(), F.col("salary").asc())


def salary_levels_of(lines: DataFrame) -> DataFrame:
    """``work_year, salary, position``: distinct accepted pairs, experience descending then salary."""
    return _levels(accepted_postings(lines))


def salary_levels_carry_of(lines: DataFrame) -> DataFrame:
    """Salary levels where a rejected salary reuses the file's last accepted salary.

    Only lines that pass the field-count, leading-digit and experience rules
    take part; their own salary counts when it parses and is at least 12,
    otherwise the nearest earlier such line's salary (or 0) is used.
    """
    parsed = parse_postings(lines).where(
        F.col("reason").isNull()
        | F.col("reason").isin(CARRIED_REASONS)
    )
    own = parsed.select(
        "file", "byte_offset", "work_year",
        F.when(F.col("reason").isNull(), F.col("salary")).alias("own_salary"),
    )
    filled = carry_forward(own, "own_salary", "salary", by="file", order="byte_offset", initial=0)
    return _levels(filled.withColumn("salary", F.col("salary").cast("int")))


def level_counts(lines: DataFrame) -> DataFrame:
    """``work_year, salary, postings``: accepted lines per level."""
    return accepted_postings(lines).groupBy("work_year", "salary").agg(
        F.count(F.lit(1)).alias("postings")
    )


def mean_by_experience(lines: DataFrame) -> DataFrame:
    """``work_year, postings, avg_salary, min_salary, max_salary`` per experience level."""
    acc = accepted_postings(lines)
    return acc.groupBy("work_year").agg(
        F.count(F.lit(1)).alias("postings"),
        int_div(F.sum("salary"), F.count(F.lit(1))).alias("avg_salary"),
        F.min("salary").alias("min_salary"),
        F.max("salary").alias("max_salary"),
    )


def rejects(lines: DataFrame) -> DataFrame:
    """``file, byte_offset, reason`` for every non-header line the salary jobs reject."""
    return parse_postings(lines).where(F.col("reason").isNotNull()).select(
        "file", "byte_offset", "reason"
    )


def fields(lines: DataFrame) -> DataFrame:
    """``file, byte_offset, n_fields, salary_text, work_year`` per non-header line."""
    return parse_postings(lines).select(
        "file", "byte_offset", "n_fields", "salary_text", "work_year"
    )


def lower_bounds(lines: DataFrame) -> DataFrame:
    """``file, byte_offset, salary_text, salary`` for lines with a salary field."""
    return parse_postings(lines).where(F.col("n_fields") > SALARY_FIELD).select(
        "file", "byte_offset", "salary_text", "salary"
    )


def decoded_lines(lines: DataFrame) -> DataFrame:
    """``file, byte_offset, text, clean``: every line decoded, flagged when bytes were bad.

    GBK has no code for U+FFFD, so a replacement character in the text means
    the decoder met a malformed or truncated sequence.
    """
    decoded = decode_line_table(lines, "GBK")
    return decoded.select(
        "file", "byte_offset", "text", (~F.col("text").contains(REPLACEMENT_CHAR)).alias("clean")
    )


def repeated_records(lines: DataFrame) -> DataFrame:
    """``value, text, copies, files`` for byte-identical non-header lines seen twice or more.

    Copies are first counted per (value, file), which combines repeats inside
    each task, then per value; a record repeated across a third of the export
    is still only one partial row per task.
    """
    per_file = skip_header(lines).groupBy("value", "file").agg(F.count(F.lit(1)).alias("_n"))
    per_value = per_file.groupBy("value").agg(
        F.sum("_n").alias("copies"), F.count(F.lit(1)).alias("files")
    ).where(F.col("copies") >= 2)
    decoded = decode_line_table(per_value, "GBK")
    return decoded.select("value", "text", "copies", "files")


def paired(lines: DataFrame, keep_partial: bool = False, n: int = 2) -> DataFrame:
    """``file, record_no, record``: every ``n`` lines of each file joined into one record.

    Each line is decoded on its own.  A file's last lines are dropped if there
    are fewer, or kept as a record of their own with ``keep_partial``.  Records never span
    files, and however the input is split, each record is built once.
    """
    numbered = number_lines(decode_line_table(lines, "GBK").select("file", "byte_offset", "text"))
    return group_lines(numbered, n, "", keep_partial)


def joined_lines(lines: DataFrame, n: int) -> DataFrame:
    """``file, record_no, record, complete``: every ``n`` lines of each file joined into one record.

    ``complete`` is false for a file's last record when it has fewer lines.
    """
    numbered = number_lines(decode_line_table(lines, "GBK").select("file", "byte_offset", "text"))
    counts = lines.select("file", "byte_offset").distinct().groupBy("file").agg(F.count(F.lit(1)).alias("_lines"))
    return group_lines(numbered, n, "", True).join(counts, "file").select(
        "file", "record_no", "record", ((F.col("record_no") + 1) * n <= F.col("_lines")).alias("complete"))


# ---- queries over a folder of tables ------------------------------------------------


def _postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, POSTING_TABLE)


def salary_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct experience and minimum-salary levels, sorted."""
    return salary_levels_of(_postings(spark, tables_dir))


def salary_levels_carry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Salary levels with rejected salaries carried forward within each file."""
    return salary_levels_carry_of(_postings(spark, tables_dir))


def salary_level_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted postings per level."""
    return level_counts(_postings(spark, tables_dir))


def salary_mean_by_experience(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Salary statistics per experience level."""
    return mean_by_experience(_postings(spark, tables_dir))


def posting_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected posting lines with the first failed rule."""
    return rejects(_postings(spark, tables_dir))


def posting_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Field count, salary text and experience per posting line."""
    return fields(_postings(spark, tables_dir))


def salary_lower_bound(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Salary lower bound per posting line."""
    return lower_bounds(_postings(spark, tables_dir))


def gbk_decoded_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every posting line decoded from GBK with a clean flag."""
    return decoded_lines(_postings(spark, tables_dir))


def repeated_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posting records exported more than once."""
    return repeated_records(_postings(spark, tables_dir))


def paired_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every two lines of each export file joined into one record."""
    return paired(_postings(spark, tables_dir))


def paired_records_keep_partial(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line pairs, keeping an unpaired last line as its own record."""
    return paired(_postings(spark, tables_dir), keep_partial=True)


def paired_records_by_three(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every three lines of each export file joined into one record, incomplete ones marked."""
    return joined_lines(_postings(spark, tables_dir), 3)


# ---- batch jobs ---------------------------------------------------------------------


def run_salary_levels(spark: SparkSession, input_path: str, output_path: str,
                      rejects_path: str | None = None, carry: bool = False,
                      on_malformed: str = "set_aside", text: bool = False) -> DataFrame:
    """Job: write ``work_year  salary`` lines (two spaces) in level order.

    Lines that the levels do not use are kept by ``write_rejects``.  With
    ``on_malformed="fail"`` a line with too few fields stops the job.  ``text``
    reads text files in place of a line table.
    """
    if on_malformed not in ("set_aside", "fail"):
        raise ValueError("on_malformed must be 'set_aside' or 'fail'")
    lines = read_job_lines(spark, input_path, text)
    unused = rejects(lines)
    if on_malformed == "fail":
        for short in unused.where("reason = 'too_few_fields'").limit(1).collect():
            raise ValueError(f"malformed line {short.file}@{short.byte_offset}: {short.reason}")
    if carry:
        unused = unused.where(~F.col("reason").isin(CARRIED_REASONS))
    levels = salary_levels_carry_of(lines) if carry else salary_levels_of(lines)
    write_sorted_lines(levels, formatted_line("work_year", "salary", sep="  "), output_path,
                       "position")
    write_rejects(unused, output_path, rejects_path)
    return levels


def run_paired_records(spark: SparkSession, input_path: str, output_path: str,
                       keep_partial: bool = False, text: bool = False, n: int = 2) -> DataFrame:
    """Job: write records of ``n`` lines one per line, sorted by record text; ``text`` reads text files."""
    records = paired(read_job_lines(spark, input_path, text), keep_partial, n)
    write_sorted_lines(records, F.col("record"), output_path, "record")
    return records


# ---- salary prediction ----------------------------------------------------------------

SALARY_FEATURES = ["title", "city", "industry", "company_size", "education", "work_year"]


def salary_training_rows(lines: DataFrame) -> DataFrame:
    """Accepted postings with their features and salary label."""
    return parse_postings(lines).where(F.col("reason").isNull()).select(
        "file", "byte_offset", *SALARY_FEATURES, "salary"
    )


def run_salary_prediction(spark: SparkSession, input_path: str, model_path: str,
                          report_path: str | None = None) -> DataFrame:
    """Job: train the salary model, save it, and write the held-out error report."""
    from recordflow.models.regression import train_and_predict

    rows = salary_training_rows(spark.read.parquet(input_path))
    predictions, report = train_and_predict(rows, SALARY_FEATURES, "salary", model_path)
    if report_path:
        report.write.mode("overwrite").json(report_path)
    return predictions.select("file", "byte_offset", "salary", "predicted")


def salary_prediction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out salary predictions; model and error report are saved under the checkpoint folder."""
    import uuid

    from recordflow.session import checkpoint_dir

    run = f"{checkpoint_dir(spark)}/salary_model/{uuid.uuid4().hex}"
    return run_salary_prediction(spark, f"{tables_dir.rstrip('/')}/{POSTING_TABLE}.parquet",
                                 f"{run}/model", f"{run}/report")
