"""Readers for the landing directory where source systems deliver extracts and raw logs."""

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from paywarden.functions.wording import Phrasebook
from paywarden.sources.files import FileSystemClient
from paywarden.sources.schemas import INPUT_SCHEMAS
from paywarden.sources.split_csv import read_split_csv
from paywarden.sources.tables import MissingTableError

# RFC 4180 with a header row. Spark's defaults would trim values and treat backslashes and NULs as escape characters.
CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
CSV_WRITE_OPTIONS = {
    **CSV_DIALECT,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# Fail fast on a mismatched header or a malformed value instead of producing nulls.
_STRICT_CSV_OPTIONS = {**CSV_DIALECT, "enforceSchema": "false", "mode": "FAILFAST"}

# Maps each input format to its file type and read options. 'csv' allows multiline values, so each file is read by
# one task and large extracts should be delivered as part files. 'csv-lines' requires one record per line, which makes
# files splittable. 'csv-split' is multiline and splittable at the cost of a shuffle; streams read it like 'csv'.
INPUT_FORMATS = {
    "parquet": ("parquet", {}),
    "csv": ("csv", {**_STRICT_CSV_OPTIONS, "multiLine": "true"}),
    "csv-lines": ("csv", _STRICT_CSV_OPTIONS),
    "csv-split": ("csv", {**_STRICT_CSV_OPTIONS, "multiLine": "true"}),
}


class InputFolder(Mapping[str, DataFrame]):
    """Maps input names to DataFrames. Each input is a file or directory named `<name>.<file type>`."""

    def __init__(self, spark: SparkSession, folder: str, input_format: str = "parquet"):
        if input_format not in INPUT_FORMATS:
            raise ValueError(
                f"The input format must be one of {', '.join(INPUT_FORMATS)}, not {input_format}"
            )
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._file_type, self._options = INPUT_FORMATS[input_format]
        self._finds_records = input_format == "csv-split"
        self._files = FileSystemClient(spark, folder)

    def file_name(self, name: str) -> str:
        """Return the input's file or directory name, including the extension."""
        return f"{name}.{self._file_type}"

    def __contains__(self, name: object) -> bool:
        return name in INPUT_SCHEMAS and self._files.exists(
            f"{self.folder}/{self.file_name(name)}"
        )

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self:
            raise MissingTableError(
                f"{self.file_name(name)} is missing from {self.folder}"
            )
        path = f"{self.folder}/{self.file_name(name)}"
        if self._finds_records:
            return read_split_csv(
                self.spark, path, INPUT_SCHEMAS[name], _STRICT_CSV_OPTIONS
            )
        return self.spark.read.load(
            path, self._file_type, INPUT_SCHEMAS[name], **self._options
        )

    def __iter__(self) -> Iterator[str]:
        return (name for name in INPUT_SCHEMAS if name in self)

    def __len__(self) -> int:
        return sum(1 for _ in self)

    def require(self, *names: str) -> None:
        """Check that the inputs exist, raising a single FileNotFoundError that lists all missing files."""
        if missing_files := [
            self.file_name(name) for name in names if name not in self
        ]:
            raise FileNotFoundError(
                f"Missing from {self.folder}: {', '.join(missing_files)}"
            )

    def stream(self, name: str, files_per_batch: int = 1_000) -> DataFrame:
        """Read the input as a streaming DataFrame that processes each file once."""
        self.require(name)
        # File streams require a directory or a glob. This glob matches only the input, whether file or directory.
        glob_pattern = f"{self.folder}/{{{self.file_name(name)}}}"
        options = {**self._options, "maxFilesPerTrigger": files_per_batch}
        return self.spark.readStream.load(
            glob_pattern, self._file_type, INPUT_SCHEMAS[name], **options
        )

    def phrasebook(self) -> Phrasebook:
        """Load the analyst-facing phrases from `review_phrases`, falling back to the built-in defaults."""
        return (
            Phrasebook.from_table(self["review_phrases"])
            if "review_phrases" in self
            else Phrasebook.built_in()
        )
