"""SQL expressions for business key strings and the hash keys and link keys derived from them."""

from collections.abc import Callable, Iterable
from operator import attrgetter

from skyledger.model import Column, Entity, Link

# Maps a column to the SQL expression for its value.
ColumnResolver = Callable[[Column], str]

_RESOLVE_BY_NAME: ColumnResolver = attrgetter("name")


def pad_char(column: Column, value: str) -> str:
    """Right-pad a ``char(n)`` value with spaces to match the source database. Never truncates."""
    if column.kind != "char":
        return value
    return f"rpad({value}, greatest({column.width}, length({value})), ' ')"


def trim_char_padding(column: Column, value: str) -> str:
    """Strip trailing spaces from a ``char(n)`` value for comparison and output."""
    return f"rtrim({value})" if column.kind == "char" else value


def key_text(
    columns: Iterable[Column], resolver: ColumnResolver = _RESOLVE_BY_NAME
) -> str:
    """Concatenate the padded columns with commas. The result is null if any column is null."""
    return " || ',' || ".join(
        f"string({pad_char(column, resolver(column))})" for column in columns
    )


def parent_hash_key(
    entity: Entity, link: Link, resolver: ColumnResolver = _RESOLVE_BY_NAME
) -> str:
    """Return the hub hash key of the parent row a link references: the MD5 of its key text."""
    return f"md5({key_text(entity.pick(link.columns), resolver)})"


def link_key(
    entity: Entity, link: Link, resolver: ColumnResolver = _RESOLVE_BY_NAME
) -> str:
    """Return the link hash key: the MD5 of the pipe-delimited key texts of its inputs."""
    hash_input = " || '|' || ".join(
        key_text(entity.pick(group), resolver) for group in link.key_inputs
    )
    return f"md5({hash_input})"
