"""Catalog of predefined queries, each a function of a SparkSession and a data directory."""

from collections.abc import Callable
from importlib import import_module
from importlib.resources import files
from inspect import isfunction

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "worktrail.profiles",
    "worktrail.employment",
    "worktrail.pay",
    "worktrail.titles",
    "worktrail.careers",
    "worktrail.quality",
    "worktrail.models",
    "worktrail.plans",
)


def queries(*packages: str) -> dict[str, Query]:
    """Return the public functions of each package's ``queries`` module, keyed by name.

    Defaults to all packages.
    """
    modules = [import_module(f"{package}.queries") for package in packages or PACKAGES]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def load_sql_statements(*packages: str) -> dict[str, str]:
    """Load the reference SQL for queries with an exactly defined result, keyed by name.

    The statements live in each package's ``sql`` directory, use the DuckDB dialect and read from
    views named after the input tables. They specify the expected result without regard to scale,
    and the tests check the Spark implementations against them.
    """
    sql_dirs = [files(package) / "sql" for package in packages or PACKAGES]
    return {
        sql_file.name.removesuffix(".sql"): sql_file.read_text(encoding="utf-8")
        for sql_dir in sql_dirs
        if sql_dir.is_dir()
        for sql_file in sorted(sql_dir.iterdir(), key=str)
    }
