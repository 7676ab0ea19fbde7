"""API entity definitions and their mappings to warehouse tables."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Mapping
from dataclasses import dataclass, field, replace

MERGE_KEY = ("source", "id")
IS_STAGE_CHANGE = "code = 'stage'"

# Two optional columns list a record's leaf fields: ALL_FIELDS holds every leaf, and NEW_FIELDS the
# populated leaves with no declared column. Both have type ALL_FIELDS_TYPE and are populated from
# the ALL_LEAVES_COLUMN path.
ALL_FIELDS = "all_fields"
NEW_FIELDS = "new_fields"
LEAF_LIST_COLUMNS = (ALL_FIELDS, NEW_FIELDS)
ALL_FIELDS_TYPE = "array<struct<path: string, value: string>>"
ALL_LEAVES_COLUMN = "_leaves"


@dataclass(frozen=True)
class Target:
    """A warehouse table. ``fields`` maps each table-specific column to a JSON path."""

    name: str
    fields: Mapping[str, str] = field(compare=False)
    shared: bool = False

    @property
    def key(self) -> tuple[str, ...]:
        """The merge key. Ids are scoped to their source and, in a shared table, their entity."""
        return ("source", "entity", "id") if self.shared else MERGE_KEY

    @property
    def columns(self) -> tuple[str, ...]:
        entity_columns = ("entity",) if self.shared else ()
        return (
            "id",
            "source",
            *entity_columns,
            *self.fields,
            "country",
            "creation_dtm",
        )


@dataclass(frozen=True)
class Entity:
    """An API record type and its load configuration.

    Attributes:
        landed_in: The landing table that holds its raw responses.
        endpoint: Its list endpoint, relative to the API base URL. None if fetched via a parent.
        params: Request parameters other than pagination and the incremental filter.
        paged: Whether its responses are paginated.
        incremental: Whether it is read from the source's watermark onwards instead of in full.
        feeds: If set, only records from these feeds are loaded.
        parent: The entity whose records link to this one.
        relationship: The parent's relationship that holds the link.
        defaulted: Paths that staging requires even when they are missing from an entire batch.
        blanked: Paths whose values are never stored.
    """

    name: str
    target: Target
    landed_in: str
    endpoint: str | None = None
    params: Mapping[str, str] = field(default_factory=dict, compare=False)
    paged: bool = True
    incremental: bool = False
    feeds: tuple[str, ...] = ()
    parent: Entity | None = None
    relationship: str | None = None
    defaulted: tuple[str, ...] = ()
    blanked: tuple[str, ...] = ()

    def stored_as(self, columns: Iterable[str]) -> Entity:
        """Return a copy of this entity with its fields extended to match the stored ``columns``.

        A column named after a path, such as ``attributes.sourced``, is populated from that path,
        so adding a column to the stored table is enough to load an extra field. The
        ``LEAF_LIST_COLUMNS`` are enabled the same way.
        """
        paths = {
            column: ALL_LEAVES_COLUMN if column in LEAF_LIST_COLUMNS else column
            for column in columns
        }
        extra_fields = {
            column: path
            for column, path in paths.items()
            if "." in path or path == ALL_LEAVES_COLUMN
        }
        return replace(
            self,
            target=replace(self.target, fields={**self.target.fields, **extra_fields}),
        )


def attributes(*columns: str) -> dict[str, str]:
    """Fields for attributes: ``updated_at`` reads ``attributes.updated-at``."""
    return {column: f"attributes.{column.replace('_', '-')}" for column in columns}


def related_id_fields(*names: str) -> dict[str, str]:
    """Fields for foreign keys: ``job`` gives ``job_id`` from ``relationships.job.data.id``."""
    return {
        f"{name}_id": f"relationships.{name.replace('_', '-')}.data.id"
        for name in names
    }


def related_link_fields(*names: str) -> dict[str, str]:
    """Build link fields, e.g. ``job`` maps ``job_link`` to ``relationships.job.links.related``."""
    return {f"{name}_link": f"relationships.{name}.links.related" for name in names}


DIMENSION_TARGET = Target(
    "wh_dimensions",
    attributes("name") | related_id_fields("department", "location"),
    shared=True,
)

# Dimension entities, with their endpoints and request parameters. These are always read in full.
COMPANY = Entity("company", DIMENSION_TARGET, "dim_pages", "company", paged=False)
DEPARTMENT = Entity("department", DIMENSION_TARGET, "dim_pages", "departments")
LOCATION = Entity("location", DIMENSION_TARGET, "dim_pages", "locations")
ROLE = Entity("roles", DIMENSION_TARGET, "dim_pages", "roles")
REJECT_REASON = Entity(
    "reject_reasons", DIMENSION_TARGET, "dim_pages", "reject-reasons"
)
USER = Entity(
    "users",
    DIMENSION_TARGET,
    "dim_pages",
    "users",
    params={"include": "department,location"},
    defaulted=("relationships.department.data.id",),
)

# Fact entities, with their columns, endpoints, request parameters and defaulted or blanked paths.
JOB = Entity(
    "job",
    Target(
        "wh_jobs",
        attributes("created_at", "updated_at", "title", "human_status", "feed")
        | related_id_fields("department", "location", "role", "user")
        | {"internal_url": "links.careersite-job-internal-url"},
    ),
    "fact_pages",
    "jobs",
    params={"include": "department,location,role,user", "filter[status]": "all"},
    incremental=True,
    feeds=("public", "internal"),
    defaulted=(
        "links.careersite-job-internal-url",
        "relationships.department.data.id",
        "relationships.location.data.id",
        "relationships.role.data",
        "relationships.role.data.id",
        "relationships.role.data.type",
    ),
)
APPLICATION = Entity(
    "job_application",
    Target(
        "wh_applications",
        attributes(
            "created_at",
            "updated_at",
            "rejected_at",
            "changed_stage_at",
            "referring_site",
        )
        | related_id_fields("candidate", "job", "stage", "reject_reason")
        | {"reject_reason_type": "relationships.reject-reason.data.type"},
    ),
    "fact_pages",
    "job-applications",
    params={"include": "candidate,job,stage,reject-reason"},
    incremental=True,
    defaulted=("relationships.reject-reason.data.id",),
    blanked=("relationships.reject-reason.data.type",),
)
CANDIDATE = Entity(
    "candidate",
    Target(
        "wh_candidates",
        attributes(
            "created_at",
            "updated_at",
            "first_name",
            "last_name",
            "email",
            "phone",
            "tags",
        ),
    ),
    "fact_pages",
    "candidates",
    params={"include": "activities"},
    incremental=True,
    defaulted=("relationships.user.data",),
)

# Child entities have no list endpoint and are fetched by following links in their parent records.
STAGE = Entity(
    "stages",
    Target("wh_stages", attributes("name", "stage_type")),
    "link_responses",
    paged=False,
    parent=APPLICATION,
    relationship="stage",
)
ACTIVITY = Entity(
    "activities",
    Target(
        "wh_activities",
        attributes("created_at")
        | related_id_fields("candidate", "user")
        | attributes("code"),
    ),
    "activity_pages",
    params={"include": "user"},
    parent=CANDIDATE,
    relationship="activities",
)

# Application relationships whose links are followed, mapped to the entity they reference.
APPLICATION_LINKS = {"candidate": CANDIDATE, "job": JOB, "stage": STAGE}

DIMENSIONS = (COMPANY, DEPARTMENT, LOCATION, ROLE, USER, REJECT_REASON)
FACTS = (JOB, APPLICATION, CANDIDATE)
CHILD_ENTITIES = (STAGE, ACTIVITY)

# The entity that each foreign key column references, within the same source.
FOREIGN_KEYS = {
    "candidate_id": CANDIDATE,
    "department_id": DEPARTMENT,
    "job_id": JOB,
    "location_id": LOCATION,
    "reject_reason_id": REJECT_REASON,
    "role_id": ROLE,
    "stage_id": STAGE,
    "user_id": USER,
}

ENTITIES_BY_MODE = {
    "FULL": (*DIMENSIONS, *FACTS, *CHILD_ENTITIES),
    "DIM": DIMENSIONS,
    "FACT": (*FACTS, *CHILD_ENTITIES),
}


def get_entities_for_mode(mode: str) -> tuple[Entity, ...]:
    """Return the entities included in a load mode."""
    if mode not in ENTITIES_BY_MODE:
        raise ValueError(
            f"Unknown mode {mode!r}; choose one of {', '.join(ENTITIES_BY_MODE)}"
        )
    return ENTITIES_BY_MODE[mode]


def group_entities(
    entities: Iterable[Entity], key: Callable[[Entity], Hashable]
) -> list[list[Entity]]:
    """Group entities by ``key``, preserving input order."""
    groups: dict[Hashable, list[Entity]] = {}
    for entity in entities:
        groups.setdefault(key(entity), []).append(entity)
    return list(groups.values())


def get_entity_names(entities: Iterable[Entity]) -> list[str]:
    return [entity.name for entity in entities]


def merge_entity_fields(entities: Iterable[Entity]) -> dict[str, str]:
    """Combine the field mappings of several entities so that they can be parsed in one pass."""
    return {
        column: path
        for entity in entities
        for column, path in entity.target.fields.items()
    }
