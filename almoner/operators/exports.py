"""Gift export files: raw Latin-1 CSV lines parsed into typed gifts, invalid
lines quarantined, and the valid ones upserted into the ledger.

Line 1 of each file is its header and fixes the order of the five fields.
Data lines split on commas outside double quotes (a doubled quote inside a
quoted field is a literal quote). A line is valid when it has exactly five
well-quoted fields, integer gift and constituent ids, a real YYYY-MM-DD date
and an amount that, without '$' and ',', is a signed decimal or empty. All
parsing is column expressions; the header of each file is joined to its
lines by file name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almoner.functions.money import AMOUNT_TYPE, parse_amount, try_parse_amount

FIELDS = ("gift_id", "constituent_id", "date", "amount", "type")
# Commas followed by an even number of quotes up to the end of the line lie
# outside quoted fields.
FIELD_SPLIT = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'
QUOTED = r'^"(?:[^"]|"")*"$'
INTEGER = r"^[+-]?[0-9]+$"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
VALID_COLUMNS = ["file_name", "line_no", "gift_id", "constituent_id", "gift_date", "amount", "gift_type"]


def decode_lines(lines: DataFrame) -> DataFrame:
    """(file_name, line_no, text): each line's bytes read as ISO-8859-1.
    Repeated deliveries of one (file_name, line_no) count once."""
    return lines.select("file_name", "line_no", "raw").distinct().select(
        "file_name", F.col("line_no").cast("int").alias("line_no"),
        F.decode(F.col("raw"), "ISO-8859-1").alias("text"))


def file_headers(text_lines: DataFrame) -> DataFrame:
    """(file_name, header, names): line 1 of each file and its field names."""
    h = text_lines.filter(F.col("line_no") == 1)
    names = F.transform(F.split(F.col("text"), ","), lambda s: F.lower(F.trim(s)))
    return h.select("file_name", F.col("text").alias("header"), names.alias("names"))


def _unquote(field: Column) -> Column:
    inner = F.regexp_replace(F.substring(field, 2, 1 << 30), r'"$', "")
    return F.when(field.rlike(QUOTED), F.regexp_replace(inner, '""', '"')).otherwise(field)


def parse_lines(text_lines: DataFrame) -> DataFrame:
    """Every data line with its parsed values and, if invalid, a reason."""
    headers = file_headers(text_lines)
    data = text_lines.filter(F.col("line_no") > 1).join(headers, "file_name", "left")
    raw_fields = F.split(F.col("text"), FIELD_SPLIT, -1)
    d = data.select("file_name", "line_no", "text", "names", raw_fields.alias("_raw"))
    bad_quote = F.exists("_raw", lambda f: f.contains('"') & ~f.rlike(QUOTED))
    d = d.withColumn("_bad_quote", bad_quote).withColumn("_f", F.transform("_raw", _unquote))

    def field(name: str) -> Column:
        pos = F.array_position(F.col("names"), F.lit(name))
        return F.when(pos > 0, F.try_element_at(F.col("_f"), pos.cast("int")))

    gid, cid, date, amount, gtype = (field(n) for n in FIELDS)
    amount_text = F.regexp_replace(amount, r"[$,]", "")
    header_ok = F.col("names").isNotNull() & F.forall(
        F.array(*[F.lit(n) for n in FIELDS]), lambda n: F.array_contains(F.col("names"), n)) & (
        F.size("names") == len(FIELDS))
    parsed_date = F.try_to_date(date, "yyyy-MM-dd")
    reason = (F.when(~header_ok, "header")
              .when(F.size("_f") != len(FIELDS), "field count")
              .when(F.col("_bad_quote"), "quoting")
              .when(~F.coalesce(gid.rlike(INTEGER), F.lit(False)) | gid.try_cast("bigint").isNull(), "gift_id")
              .when(~F.coalesce(cid.rlike(INTEGER), F.lit(False)) | cid.try_cast("bigint").isNull(),
                    "constituent_id")
              .when(~F.coalesce(date.rlike(ISO_DATE), F.lit(False)) | parsed_date.isNull(), "date")
              .when((amount_text != "") & try_parse_amount(amount).isNull(), "amount"))
    return d.select(
        "file_name", "line_no", "text", reason.alias("reason"),
        gid.try_cast("bigint").alias("gift_id"), cid.try_cast("bigint").alias("constituent_id"),
        parsed_date.alias("gift_date"),
        try_parse_amount(amount).alias("amount"),
        F.when(gtype != "", gtype).alias("gift_type"))


def valid_lines(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reason").isNull()).select(*VALID_COLUMNS)


def quarantine(parsed: DataFrame) -> DataFrame:
    """Invalid lines with file name, line number, raw text and reason."""
    return parsed.filter(F.col("reason").isNotNull()).select("file_name", "line_no", F.col("text").alias("raw"),
                                                           "reason")


def file_summary(text_lines: DataFrame, parsed: DataFrame, ledger_ids: DataFrame) -> DataFrame:
    """Per file: header, data lines, valid and invalid lines, and distinct
    gift ids of valid lines missing from the ledger."""
    valid = parsed.filter(F.col("reason").isNull())
    new_ids = (valid.select("file_name", "gift_id").distinct()
               .join(ledger_ids.select("gift_id").distinct(), "gift_id", "left_anti")
               .groupBy("file_name").agg(F.count(F.lit(1)).alias("new_gift_ids")))
    counts = parsed.groupBy("file_name").agg(F.count(F.lit(1)).alias("data_lines"),
                                             F.count_if(F.col("reason").isNull()).alias("valid"))
    files = text_lines.select("file_name").distinct()
    out = (files.join(file_headers(text_lines).select("file_name", "header"), "file_name", "left")
           .join(counts, "file_name", "left").join(new_ids, "file_name", "left"))
    zero = F.lit(0).cast("long")
    return out.select("file_name", "header", F.coalesce("data_lines", zero).alias("data_lines"),
                      F.coalesce("valid", zero).alias("valid"),
                      (F.coalesce("data_lines", zero) - F.coalesce("valid", zero)).alias("invalid"),
                      F.coalesce("new_gift_ids", zero).alias("new_gift_ids"))


def merge_into_ledger(ledger: DataFrame, valid: DataFrame) -> DataFrame:
    """One current row per gift id: the last valid export line by
    (file_name, line_no) wins over earlier lines and over the ledger.

    Only the delivery is reduced to its newest lines; ledger rows it does not
    touch pass an anti-join on the gift id and a hash aggregate that drops
    their copies, so the ledger is never sorted for a small delivery.
    """
    line = F.struct("file_name", "line_no")
    values = F.struct("constituent_id", F.col("gift_date").cast("timestamp_ntz").alias("gift_ts"),
                      F.col("amount").cast(AMOUNT_TYPE).alias("amount"), "gift_type",
                      F.col("file_name").alias("source_file"))
    newest = valid.groupBy("gift_id").agg(F.max_by(values, line).alias("v")).select("gift_id", "v.*")
    kept = ledger.select(
        "gift_id", F.col("constituent_id").cast("long").alias("constituent_id"),
        F.col("date").cast("timestamp_ntz").alias("gift_ts"), parse_amount(F.col("amount")).alias("amount"),
        F.col("type").alias("gift_type"), F.lit(None).cast("string").alias("source_file"))
    return kept.join(newest.select("gift_id"), "gift_id", "left_anti").distinct().unionByName(newest)
