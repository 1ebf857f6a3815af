"""Table definition: schema, constraints and partitioning."""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql.types import StructType

from playmart.functions.sql import quoted

_VARCHAR = re.compile(r"varchar\((\d+)\)")


@dataclass(frozen=True)
class Table:
    """A table's name, schema and load-time constraints.

    ``columns`` maps names to Spark SQL types. ``varchar(n)`` is stored as a string of at most
    ``n`` UTF-8 bytes. ``required`` columns are non-nullable. ``key`` is informational: it is
    audited, never enforced. Rows are rebalanced by ``partition_by`` before they are written,
    unless ``few_partitions_per_write`` is set.

    ``hidden`` columns hold internal job metadata. They are stored with the rows, default to null
    when a writer omits them, and are read only on request. Their names start with an underscore.
    """

    name: str
    columns: Mapping[str, str]
    required: tuple[str, ...] = ()
    key: str | None = None
    partition_by: str | None = None
    few_partitions_per_write: bool = False
    hidden: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self):
        # Prevent path traversal: the name becomes a directory that loads overwrite.
        if not self.name.isidentifier():
            raise ValueError(f"{self.name!r} is not a valid table name")

    @classmethod
    def from_ddl(cls, name: str, ddl: str) -> "Table":
        """Build a table definition from DDL such as ``id bigint NOT NULL, title varchar(256)``."""
        fields = StructType.fromDDL(ddl).fields
        columns = {column.name: column.dataType.simpleString() for column in fields}
        return cls(
            name,
            columns,
            tuple(column.name for column in fields if not column.nullable),
        )

    @property
    def types(self) -> dict[str, str]:
        """The storage type of each column, in schema order."""
        return {
            name: _VARCHAR.sub("string", dtype) for name, dtype in self.columns.items()
        }

    @property
    def widths(self) -> dict[str, int]:
        """The maximum length in bytes of each ``varchar`` column."""
        matches = {
            name: _VARCHAR.fullmatch(dtype) for name, dtype in self.columns.items()
        }
        return {name: int(match[1]) for name, match in matches.items() if match}

    @property
    def data_columns(self) -> list[str]:
        """The column names, excluding the partition column."""
        return [name for name in self.columns if name != self.partition_by]

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return ", ".join(
            f"{quoted(name)} {dtype}" for name, dtype in self.types.items()
        )

    @property
    def revealed(self) -> "Table":
        """A copy of this definition with the hidden columns included in ``columns``."""
        return replace(self, columns={**self.columns, **self.hidden})

    def with_columns(self, **columns: str) -> "Table":
        """Return a copy with new columns appended or existing column types overridden."""
        return replace(self, columns={**self.columns, **columns})

    def with_hidden(self, **columns: str) -> "Table":
        """Return a copy with additional hidden columns."""
        return replace(self, hidden={**self.hidden, **columns})
