"""Survey submissions: delimited country files and repeated deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Delimiter per survey file extension: tab-separated .txt, comma-separated .csv.
# Stands for no text at all, so that a quoted empty answer isn't taken for a missing one.
NO_TEXT = "\u0001"
DELIMITERS = {".txt": "\t", ".csv": ","}


def delimiter_for(path: str) -> str:
    for ext, sep in DELIMITERS.items():
        if path.lower().endswith(ext):
            return sep
    raise ValueError(f"Cannot tell the delimiter of {path!r}; expected a .txt or .csv file")


def read_survey(spark: SparkSession, path: str, sep: str | None = None, encoding: str = "UTF-8") -> DataFrame:
    """Read one survey export with a header row, every column as text.

    The delimiter follows the file extension unless given.  Types are never
    inferred, so ids such as ``007`` keep their leading zeros; quoted fields
    may hold delimiters and line breaks.
    """
    return spark.read.csv(
        path,
        header=True,
        sep=sep or delimiter_for(path),
        encoding=encoding,
        inferSchema=False,
        multiLine=True,
        quote='"',
        escape='"',
        nullValue=NO_TEXT,
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        mode="FAILFAST",
    )


def dedupe_survey_responses(survey: DataFrame) -> DataFrame:
    """One row per ``response_id``; repeated deliveries are exact copies."""
    return survey.dropDuplicates(["response_id"])
