"""Declarative model of a source schema and the Data Vault that stores its history.

A model is plain data (see ``Model.from_dict``). It drives decoding, loading and validation, so
adding a source table requires only a declaration and no new code.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, replace

_IDENTIFIER_RE = re.compile(r"[A-Za-z][A-Za-z0-9_]*")
_TYPE_RE = re.compile(
    r"(char|varchar)\((?P<width>\d+)\)|decimal\(\d+,\d+\)"
    r"|string|json|int|bigint|double|boolean|date|timestamp"
)
_TEXT_KINDS = ("char", "varchar", "string", "json")

# Metadata columns that the jobs add alongside an entity's source columns.
_RESERVED_NAMES = frozenset(
    "topic seq received_at source_table operation ts_ms key_text hash_key record "
    "load_date load_end_date hub_load_date record_source changed_at".split()
)


class ModelError(ValueError):
    """Raised when the declared model is incomplete or inconsistent."""


def _require(condition: object, message: str) -> None:
    if not condition:
        raise ModelError(message)


def _require_identifier(name: object, description: str) -> None:
    is_valid = isinstance(name, str) and _IDENTIFIER_RE.fullmatch(name)
    _require(
        is_valid,
        f"{description} needs a name of letters, digits and underscores, not {name!r}",
    )


def _require_distinct(names: Iterable[str], description: str) -> None:
    duplicates = sorted(name for name, count in Counter(names).items() if count > 1)
    _require(not duplicates, f"{description} declared twice: {', '.join(duplicates)}")


@dataclass(frozen=True)
class Column:
    """A source column. An invalid value rejects its row, or becomes null if ``lenient``."""

    name: str
    type: str
    nullable: bool = False
    lenient: bool = False

    def __post_init__(self) -> None:
        _require_identifier(self.name, "a column")
        _require(
            self.name not in _RESERVED_NAMES, f"the column name {self.name} is reserved"
        )
        _require(
            _TYPE_RE.fullmatch(self.type),
            f"column {self.name} has unknown type {self.type!r}",
        )

    @property
    def kind(self) -> str:
        """The base type, without width or precision."""
        return self.type.partition("(")[0]

    @property
    def width(self) -> int | None:
        width = _TYPE_RE.fullmatch(self.type)["width"]
        return int(width) if width else None

    @property
    def spark_type(self) -> str:
        return "string" if self.kind in _TEXT_KINDS else self.type

    @property
    def slot(self) -> str:
        """The record field name, shared across tables by columns with the same name and type."""
        return "_".join([self.name, *re.findall(r"\w+", self.type)])


@dataclass(frozen=True)
class Link:
    """A foreign key from ``columns`` of the owning entity to the hub of the ``parent`` entity.

    ``key_inputs`` are the groups of the owning entity's columns that are hashed into the link key.
    """

    name: str
    parent: str
    parent_hub: str
    columns: tuple[str, ...]
    key_inputs: tuple[tuple[str, ...], ...]
    role: str

    def __post_init__(self) -> None:
        _require_identifier(self.name, "a link")
        _require(self.parent_hub, f"link {self.name} points to no declared entity")
        _require_identifier(self.role, f"the role of {self.name}")
        _require(self.columns, f"link {self.name} names no columns")


@dataclass(frozen=True)
class Entity:
    """A source table with its hub, its links and one satellite per tracked attribute."""

    name: str
    columns: tuple[Column, ...]
    key: tuple[str, ...]
    attributes: tuple[str, ...]
    links: tuple[Link, ...]
    hub: str
    satellite_prefix: str

    def __post_init__(self) -> None:
        _require_identifier(self.name, "an entity")
        _require_identifier(self.hub, f"the hub of {self.name}")
        _require_identifier(
            self.satellite_prefix, f"the satellite prefix of {self.name}"
        )
        _require(self.key, f"entity {self.name} has no key")
        _require_distinct(self.column_names, f"columns of {self.name}")
        for name in self._used_names():
            _require(
                name in self.column_names, f"entity {self.name} has no column {name!r}"
            )
        for column in self.key_columns:
            _require(
                not column.nullable, f"key column {self.name}.{column.name} is nullable"
            )

    def _used_names(self) -> list[str]:
        groups = [
            group for link in self.links for group in (link.columns, *link.key_inputs)
        ]
        return [
            *self.key,
            *self.attributes,
            *(name for group in groups for name in group),
        ]

    def __getitem__(self, name: str) -> Column:
        return self.columns[self.column_names.index(name)]

    def pick(self, names: Iterable[str]) -> list[Column]:
        return [self[name] for name in names]

    @property
    def column_names(self) -> list[str]:
        return [column.name for column in self.columns]

    @property
    def key_columns(self) -> list[Column]:
        return self.pick(self.key)

    @property
    def kept_columns(self) -> list[Column]:
        """The columns used by at least one vault table. The others are only validated."""
        used_names = self._used_names()
        return [column for column in self.columns if column.name in used_names]

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{column.name} {column.spark_type}" for column in self.columns
        )

    def satellite(self, attribute: str) -> str:
        return f"{self.satellite_prefix}_{attribute}"

    @property
    def table_names(self) -> list[str]:
        satellites = [self.satellite(attribute) for attribute in self.attributes]
        return [self.hub, *satellites, *(link.name for link in self.links)]


@dataclass(frozen=True)
class Model:
    """The entities of one source database."""

    entities: tuple[Entity, ...]

    def __iter__(self) -> Iterator[Entity]:
        return iter(self.entities)

    def __getitem__(self, name: str) -> Entity:
        _require(name in self.names, f"the model has no entity {name!r}")
        return self.entities[self.names.index(name)]

    @property
    def names(self) -> list[str]:
        return [entity.name for entity in self]

    @property
    def table_names(self) -> list[str]:
        return [name for entity in self for name in entity.table_names]

    @property
    def columns(self) -> list[Column]:
        """The columns of all entities, deduplicated and sorted by slot."""
        return _deduplicate_by_slot(
            column for entity in self for column in entity.columns
        )

    @property
    def kept_columns(self) -> list[Column]:
        return _deduplicate_by_slot(
            column for entity in self for column in entity.kept_columns
        )

    @classmethod
    def from_dict(cls, config: Mapping) -> Model:
        """Build and validate a model from ``{"entities": [...]}``.

        An entity requires ``name``, ``key`` and ``columns`` (name to type; a trailing ``?`` makes a
        column nullable). ``attributes`` defaults to all non-key columns, ``hub`` to ``hub_<name>``,
        ``satellite_prefix`` to ``sat_<name>`` and the list of ``lenient`` columns to empty.

        Each of its ``links`` requires ``name``, ``parent`` and ``columns``. ``key_inputs`` defaults
        to the owning entity's key followed by ``columns``. ``role``, which prefixes the link's
        columns in wide rows, defaults to ``parent``.
        """
        entity_configs = config.get("entities", ())
        hubs = {
            e.get("name"): e.get("hub", f"hub_{e.get('name')}") for e in entity_configs
        }
        model = cls(tuple(_entity_from_dict(entity, hubs) for entity in entity_configs))
        _require(model.entities, "the model has no entities")
        _require_distinct(model.names, "entities")
        _require_distinct(model.table_names, "vault tables")
        for entity in model:
            _require_distinct(
                (link.role for link in entity.links), f"link roles of {entity.name}"
            )
            for link in entity.links:
                link_types = [column.type for column in entity.pick(link.columns)]
                key_types = [column.type for column in model[link.parent].key_columns]
                _require(
                    link_types == key_types,
                    f"{link.name} doesn't fit the {link.parent} key",
                )
        return model

    def only(self, *names: str) -> Model:
        """Restrict the model to the named entities or vault tables, always including their hubs."""
        unknown = set(names) - set(self.names) - set(self.table_names)
        _require(not unknown, f"not in the model: {', '.join(sorted(unknown))}")
        selected = []
        for entity in self:
            if entity.name in names:
                selected.append(entity)
            elif set(entity.table_names) & set(names):
                attributes = tuple(
                    a for a in entity.attributes if entity.satellite(a) in names
                )
                links = tuple(link for link in entity.links if link.name in names)
                selected.append(replace(entity, attributes=attributes, links=links))
        return Model(tuple(selected))

    def keys_only(self) -> Model:
        """Restrict the model to its hubs, for jobs that don't read attribute values."""
        return self.only(*(entity.hub for entity in self))

    def links_only(self) -> Model:
        """Restrict the model to its hubs and links."""
        return Model(tuple(replace(entity, attributes=()) for entity in self))

    def with_attribute(self, entity_name: str, name: str, type_: str) -> Model:
        """Add a tracked attribute. It is lenient, so previously accepted changes remain valid."""
        original = self[entity_name]
        column = Column(name, type_, nullable=True, lenient=True)
        updated = replace(
            original,
            columns=(*original.columns, column),
            attributes=(*original.attributes, name),
        )
        return Model(
            tuple(updated if entity is original else entity for entity in self)
        )


def _deduplicate_by_slot(columns: Iterable[Column]) -> list[Column]:
    by_slot = {column.slot: column for column in columns}
    return [by_slot[slot] for slot in sorted(by_slot)]


def _entity_from_dict(config: Mapping, hubs: Mapping[str, str]) -> Entity:
    name = config.get("name")
    key = tuple(config.get("key") or ())
    column_types = config.get("columns") or {}
    lenient_columns = config.get("lenient", ())
    return Entity(
        name=name,
        columns=tuple(
            Column(
                column,
                type_.removesuffix("?"),
                type_.endswith("?"),
                column in lenient_columns,
            )
            for column, type_ in column_types.items()
        ),
        key=key,
        attributes=tuple(
            config.get("attributes", (n for n in column_types if n not in key))
        ),
        links=tuple(
            _link_from_dict(link, key, hubs) for link in config.get("links", ())
        ),
        hub=hubs[name],
        satellite_prefix=config.get("satellite_prefix", f"sat_{name}"),
    )


def _link_from_dict(
    config: Mapping, owner_key: tuple[str, ...], hubs: Mapping[str, str]
) -> Link:
    columns = tuple(config.get("columns") or ())
    return Link(
        name=config.get("name"),
        parent=config.get("parent"),
        parent_hub=hubs.get(config.get("parent")),
        columns=columns,
        key_inputs=tuple(map(tuple, config.get("key_inputs", (owner_key, columns)))),
        role=config.get("role", config.get("parent")),
    )
