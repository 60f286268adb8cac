"""Output file formats, with the read and write options needed for a lossless round trip."""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field


@dataclass(frozen=True)
class FileFormat:
    name: str
    write_options: Mapping[str, str] = field(default_factory=dict)
    read_options: Mapping[str, str] = field(default_factory=dict)


PARQUET = FileFormat("parquet")
TEXT = FileFormat("text", read_options={"lineSep": "\n"})

_CSV_DIALECT = {
    "header": "false",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}

# Lossless headerless CSV. Null is written as an empty field and the empty string as "".
CSV = FileFormat(
    "csv",
    # Multiline CSV files are not splittable, so keep them small.
    write_options={**_CSV_DIALECT, "maxRecordsPerFile": "200000"},
    # Spark reads even a quoted value as null if it equals `nullValue`, so use a sentinel that never appears in logs.
    read_options={
        **_CSV_DIALECT,
        "multiLine": "true",
        "mode": "FAILFAST",
        "nullValue": uuid.uuid4().hex,
    },
)
