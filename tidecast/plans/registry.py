"""Registry-line jobs: ID-number validation and migration, typed CSV totals, the
lateral name#age split and the SQL-table load.

``id_lines`` rows are text lines ``id_number,name,age,address``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.functions.idnumber import invalid_reason, upgrade_to_18
from tidecast.operators.lateral import lateral_split
from tidecast.sources.files import read_lines, write_csv
from tidecast.sources.tables import read_table

INTEGER_TEXT = r"^[+-]?[0-9]+$"


def lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "id_lines")


def fields(line: Column) -> Column:
    """The comma-separated fields of a line, empty ones kept."""
    return F.split(line, ",", -1)


def trimmed_field(line: Column, i: int) -> Column:
    return F.trim(F.try_element_at(fields(line), F.lit(i + 1)))


# --- ID numbers -------------------------------------------------------------------

def validate_ids(df: DataFrame, line: str = "line") -> DataFrame:
    """Each line with its ID number (first field, trimmed), ``is_valid`` and the first
    failed check as ``reason``."""
    idn = trimmed_field(F.col(line), 0)
    d = df.withColumn("id_number", idn).withColumn("reason", invalid_reason(F.col("id_number")))
    return d.withColumn("is_valid", F.col("reason").isNull())


def id_number_validation(spark: SparkSession, base: str) -> DataFrame:
    out = validate_ids(lines(spark, base))
    return out.select("line_id", "id_number", "is_valid", "reason")


def valid_id_lines(spark: SparkSession, base: str) -> DataFrame:
    """The validation job's main output: the lines whose ID number is valid."""
    return validate_ids(lines(spark, base)).where("is_valid").select("line_id", "line")


def id_number_upgrade(spark: SparkSession, base: str) -> DataFrame:
    """15-character numbers in their 18-character form; NULL when invalid."""
    d = lines(spark, base).withColumn("id15", trimmed_field(F.col("line"), 0))
    d = d.where(F.length("id15") == 15)
    return d.select("line_id", "id15", upgrade_to_18(F.col("id15")).alias("id18"))


# --- Typed records ----------------------------------------------------------------

def decode_person(df: DataFrame, line: str = "line") -> DataFrame:
    """Lines as typed records (id_number, name, age, address). A line loads only with
    exactly four fields and an integer age; ``is_reject`` flags the others."""
    f = fields(F.col(line))
    age_text = F.trim(F.try_element_at(f, F.lit(3)))
    ok = (F.size(f) == 4) & F.coalesce(age_text.rlike(INTEGER_TEXT), F.lit(False)) \
        & age_text.try_cast("int").isNotNull()
    return df.select(
        "*",
        F.trim(F.try_element_at(f, F.lit(1))).alias("id_number"),
        F.trim(F.try_element_at(f, F.lit(2))).alias("name"),
        F.when(ok, age_text.try_cast("int")).alias("age"),
        F.trim(F.try_element_at(f, F.lit(4))).alias("address"),
        (~ok).alias("is_reject"))


def age_totals(records: DataFrame) -> DataFrame:
    loaded = records.where(~F.col("is_reject"))
    return loaded.groupBy("name").agg(F.sum("age").cast("long").alias("total_age"))


def person_age_totals_csv(spark: SparkSession, base: str) -> DataFrame:
    """Sum of age per name over the lines that load as typed records."""
    return age_totals(decode_person(lines(spark, base)))


# --- SQL table load ---------------------------------------------------------------

def person_rows(df: DataFrame) -> DataFrame:
    """Lines with exactly four fields, each trimmed; age NULL when not an integer."""
    f = fields(F.col("line"))
    age_text = F.trim(F.try_element_at(f, F.lit(3)))
    age = F.when(age_text.rlike(INTEGER_TEXT), age_text.try_cast("int"))
    return df.where(F.size(f) == 4).select(
        "line_id",
        F.trim(F.try_element_at(f, F.lit(1))).alias("id_number"),
        F.trim(F.try_element_at(f, F.lit(2))).alias("name"),
        age.alias("age"),
        F.trim(F.try_element_at(f, F.lit(4))).alias("address"))


def run_person_age_totals(spark: SparkSession, lines_path: str, out_path: str) -> int:
    """The file job: read registry text lines, keep the records that load under the
    declared layout (exactly four fields, integer age), write the totals per name as
    one headerless CSV file (overwriting) and return the number of rejected lines."""
    records = decode_person(read_lines(spark, lines_path).withColumnRenamed("value", "line"))
    records = records.persist()
    try:
        write_csv(age_totals(records), out_path, num_files=1)
        return records.where("is_reject").count()
    finally:
        records.unpersist()


# --- Lateral split ----------------------------------------------------------------

def packed_name_age(df: DataFrame) -> DataFrame:
    """``packed`` = trimmed name + '#' + trimmed age for lines with three or more
    fields, '' for the others."""
    f = fields(F.col("line"))
    packed = F.when(F.size(f) >= 3, F.concat(
        F.trim(F.try_element_at(f, F.lit(2))), F.lit("#"), F.trim(F.try_element_at(f, F.lit(3)))
    )).otherwise(F.lit(""))
    return df.select("line_id", packed.alias("packed"))


def name_age_lateral_split(spark: SparkSession, base: str) -> DataFrame:
    """The table function over ``packed``; lines whose value yields no row drop out."""
    packed = packed_name_age(lines(spark, base))
    out = lateral_split(packed, "packed", "#", [("name", "string"), ("age", "int")])
    return out.select("line_id", "packed", "name", "age")


# --- Reference SQL (DuckDB dialect) stating what the jobs return ---------------

_ID_SQL = """
s AS (SELECT line_id, trim(split_part(line, ',', 1)) AS id FROM id_lines),
c AS (
  SELECT *, CASE WHEN length(id) = 18 THEN substr(id, 7, 8)
                 ELSE '19' || substr(id, 7, 6) END AS birth,
         list_sum(list_transform(range(17), lambda i: TRY_CAST(substr(id, i + 1, 1) AS INTEGER)
                  * [7, 9, 10, 5, 8, 4, 2, 1, 6, 3, 7, 9, 10, 5, 8, 4, 2][i + 1])) % 11 AS m
  FROM s),
r AS (
  SELECT line_id, id,
    CASE WHEN length(id) NOT IN (15, 18) THEN 'length'
         WHEN NOT (CASE WHEN length(id) = 18 THEN regexp_full_match(id, '[0-9]{17}[0-9Xx]')
                        ELSE regexp_full_match(id, '[0-9]{15}') END) THEN 'format'
         WHEN substr(id, 1, 2) NOT IN ('11', '12', '13', '14', '15', '21', '22', '23', '31', '32',
                                       '33', '34', '35', '36', '37', '41', '42', '43', '44', '45',
                                       '46', '50', '51', '52', '53', '54', '61', '62', '63', '64',
                                       '65', '71', '81', '82', '91') THEN 'region'
         WHEN try_strptime(birth, '%Y%m%d') IS NULL THEN 'date'
         WHEN length(id) = 18 AND upper(substr(id, 18, 1)) <> substr('10X98765432', CAST(m AS INTEGER) + 1, 1)
           THEN 'checksum'
    END AS reason
  FROM c)"""

ID_NUMBER_VALIDATION_SQL = f"""
WITH {_ID_SQL}
SELECT line_id, id AS id_number, reason IS NULL AS is_valid, reason FROM r
"""

VALID_ID_LINES_SQL = f"""
WITH {_ID_SQL}
SELECT line_id, line FROM r JOIN id_lines USING (line_id) WHERE reason IS NULL
"""

ID_NUMBER_UPGRADE_SQL = f"""
WITH {_ID_SQL},
u AS (
  SELECT line_id, id AS id15, substr(id, 1, 6) || '19' || substr(id, 7, 9) AS f17, reason FROM r
  WHERE length(id) = 15),
w AS (
  SELECT *, list_sum(list_transform(range(17), lambda i: CAST(substr(f17, i + 1, 1) AS INTEGER)
              * [7, 9, 10, 5, 8, 4, 2, 1, 6, 3, 7, 9, 10, 5, 8, 4, 2][i + 1])) % 11 AS m
  FROM u WHERE reason IS NULL)
SELECT u.line_id, u.id15,
       CASE WHEN u.reason IS NULL THEN w.f17 || lower(substr('10X98765432', CAST(w.m AS INTEGER) + 1, 1)) END AS id18
FROM u LEFT JOIN w USING (line_id)
"""

PERSON_AGE_TOTALS_CSV_SQL = """
WITH f AS (SELECT string_split(line, ',') AS p FROM id_lines),
ok AS (
  SELECT trim(p[2]) AS name, TRY_CAST(trim(p[3]) AS INTEGER) AS age FROM f
  WHERE len(p) = 4 AND regexp_full_match(trim(p[3]), '[+-]?[0-9]+'))
SELECT name, sum(age)::BIGINT AS total_age FROM ok WHERE age IS NOT NULL GROUP BY name
"""

PERSON_JDBC_LOAD_SQL = """
WITH f AS (SELECT line_id, string_split(line, ',') AS p FROM id_lines)
SELECT line_id, trim(p[1]) AS id_number, trim(p[2]) AS name,
       CASE WHEN regexp_full_match(trim(p[3]), '[+-]?[0-9]+') THEN TRY_CAST(trim(p[3]) AS INTEGER)
       END AS age,
       trim(p[4]) AS address
FROM f WHERE len(p) = 4
"""

NAME_AGE_LATERAL_SPLIT_SQL = """
WITH f AS (SELECT line_id, string_split(line, ',') AS p FROM id_lines),
k AS (
  SELECT line_id, CASE WHEN len(p) >= 3 THEN trim(p[2]) || '#' || trim(p[3]) ELSE '' END AS packed
  FROM f)
SELECT line_id, packed, split_part(packed, '#', 1) AS name,
       TRY_CAST(substr(packed, strpos(packed, '#') + 1) AS INTEGER) AS age
FROM k WHERE packed <> ''
"""
