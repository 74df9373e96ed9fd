"""Read a large CSV file in parallel, even when its quoted values contain line breaks.

A line break ends a record if and only if an even number of quotes precedes it in the file. Quote parity is computed
per file split, and a prefix sum over the splits determines whether each line starts inside a quoted value. Most lines
are complete records; the rest are reassembled, even across splits. All records are parsed by Spark's CSV parser.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paywarden.functions.expressions import literal, aliased_columns
from paywarden.operators.frames import with_pushdown_barrier
from paywarden.operators.lineage import staged

_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",\n]*+)'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\r?\z"
_TRAILING_CR_PATTERN = r"\r\z"


def read_split_csv(
    spark: SparkSession, path: str, schema: str, options: Mapping[str, str]
) -> DataFrame:
    """Read RFC 4180 files with a header and LF or CRLF line endings, skipping blank lines.

    A header mismatch, unclosed quote or stray quote in an unquoted value fails the read with an error naming the file.
    """
    lines_df = _with_quote_state(spark.read.text(path, lineSep="\n"))
    expected_header = ",".join(StructType.fromDDL(schema).names)
    header_expr = f"lower(translate(line, {literal('"\r')}, ''))"
    header_error = f"raise_error(concat('The header of ', file, {literal(f' must be {expected_header}')}))"
    lines_df = lines_df.filter(
        f"CASE WHEN NOT is_header THEN true WHEN {header_expr} != {literal(expected_header)} THEN {header_error} END"
    )

    # Lines from one odd-quote line through the next share a grouping key. Only these lines are shuffled again.
    is_complete_record = "is_odd = 0 AND odd_so_far % 2 = 0"
    quote_error = (
        "raise_error(concat('Unbalanced quotes in ', file, ' near: ', left(line, 80)))"
    )
    multiline_df = (
        lines_df.filter(f"NOT ({is_complete_record})")
        .groupBy("file", F.expr("(odd_so_far + 1) DIV 2"))
        .agg(
            *aliased_columns(
                line="array_join(sort_array(collect_list(struct(split, place, line))).line, chr(10))"
            )
        )
        .selectExpr(
            f"IF(line RLIKE {literal(_RECORD_PATTERN)}, line, {quote_error}) AS line"
        )
    )
    strip_cr_expr = f"IF(endswith(line, chr(13)), regexp_replace(line, {literal(_TRAILING_CR_PATTERN)}, ''), line)"
    records_df = with_pushdown_barrier(
        lines_df.filter(is_complete_record).select("line").union(multiline_df),
        "record",
        strip_cr_expr,
    ).filter("record != ''")
    return records_df.select(
        F.inline(F.array(F.from_csv("record", schema, dict(options))))
    )


def _with_quote_state(text_df: DataFrame) -> DataFrame:
    """Flag lines with an odd number of quotes (`is_odd`) and add their inclusive running count per file."""
    lines_df = text_df.select(
        *aliased_columns(
            line="value",
            file="_metadata.file_path",
            split="_metadata.file_block_start",
            place="monotonically_increasing_id()",
            is_odd="""(octet_length(value) - octet_length(replace(value, '"'))) % 2""",
        )
    )
    split_counts_df = lines_df.groupBy("file", "split").agg(
        *aliased_columns(odd="sum(is_odd)")
    )
    prefix_sum_expr = (
        "sum(odd) OVER (PARTITION BY file ORDER BY split) - odd AS odd_before"
    )
    split_window = (
        "OVER (PARTITION BY file, split ORDER BY place ROWS UNBOUNDED PRECEDING)"
    )
    return lines_df.join(
        staged(split_counts_df.selectExpr("file", "split", prefix_sum_expr)),
        ["file", "split"],
    ).select(
        "*",
        *aliased_columns(
            odd_so_far=f"odd_before + sum(is_odd) {split_window}",
            is_header=f"split = 0 AND count(*) {split_window} = 1",
        ),
    )
