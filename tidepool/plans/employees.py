"""Employee reports over the relational ``employees`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.sources.jdbc import jdbc_options, read_jdbc_table
from tidepool.sources.tables import read_table

EMPLOYEE_COLUMNS = ("emp_no", "birth_date", "first_name", "last_name", "gender", "hire_date")


def employees_from_database(spark: SparkSession, url: str, user: str, password: str, table: str = "employees", num_partitions: int = 8, driver: str | None = None) -> DataFrame:
    """The whole employees table over JDBC, split into ``num_partitions`` ranges of ``emp_no``."""
    opts = jdbc_options(url, table, user=user, password=password, driver=driver)
    return read_jdbc_table(spark, opts, "emp_no", num_partitions).select(*EMPLOYEE_COLUMNS)


def employees_db_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The employees table with its stored types, read from its Parquet export in ``tables_dir``."""
    return read_table(spark, tables_dir, "employees").select(*EMPLOYEE_COLUMNS)


def employees_hires_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employees per hire year and gender."""
    e = employees_db_read(spark, tables_dir)
    return e.groupBy(F.year("hire_date").alias("hire_year"), "gender").agg(F.count(F.lit(1)).alias("n"))
