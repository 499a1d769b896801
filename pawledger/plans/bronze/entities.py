"""The five bronze entities, and how each is extracted from the wide export row."""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from pawledger.operators.columns import conform_to_schema, unpivot_roles
from pawledger.operators.dedup import validate
from pawledger.plans.bronze.archive import LINEAGE_FIELDS

# Rows that differ only in these columns are duplicates. File name and ingest date are still compared, so
# bronze keeps redelivered records; deduplicating those is left to silver.
DEDUP_IGNORED_COLUMNS = ("ingest_timestamp", "record_hash")

_PERSON_COLUMNS = (
    "first_name",
    "last_name",
    "gender",
    "dob",
    "email",
    "phone",
    "address",
    "city",
    "state",
)


@dataclass(frozen=True)
class Entity:
    """A bronze table definition. The first column is the key, which must be non-null but need not be unique.

    Columns are strings unless overridden in ``types``. ``optional`` columns are outside the canonical export
    schema and are populated only when a file includes them. An entity with ``is_event`` set appears about once
    per file; other entities are repeated with each of their events.
    """

    name: str
    comment: str
    columns: str
    types: Mapping[str, str] = field(default_factory=dict)
    optional: tuple[str, ...] = ()
    reshape: Callable[[DataFrame], DataFrame] | None = None
    rows_per_record: int = 1
    is_event: bool = False

    @property
    def table_name(self) -> str:
        """The name of the stored table."""
        return f"bronze_{self.name}"

    @property
    def key(self) -> str:
        """The required key column. Rows where it is null are dropped."""
        return self.columns.split()[0]

    @property
    def own_fields(self) -> dict[str, str]:
        """The entity's column names and types, excluding lineage."""
        return {name: self.types.get(name, "string") for name in self.columns.split()}

    @property
    def fields(self) -> dict[str, str]:
        """The stored table's column names and types, including lineage."""
        return {**self.own_fields, **LINEAGE_FIELDS}

    def project(self, stamped: DataFrame) -> DataFrame:
        """Select and cast the entity's columns from export rows with lineage. Supports streaming DataFrames."""
        if self.optional and "extra_columns" in stamped.columns:
            stamped = stamped.withColumns(
                {name: col("extra_columns")[name] for name in self.optional}
            )
        return conform_to_schema(
            self.reshape(stamped) if self.reshape else stamped, self.fields
        )

    def validate(
        self, projected_df: DataFrame, few_duplicates: bool = False
    ) -> DataFrame:
        """Drop rows with a null key, and deduplicate within each file name and ingest date."""
        return validate(projected_df, [self.key], DEDUP_IGNORED_COLUMNS, few_duplicates)


def people(stamped: DataFrame) -> DataFrame:
    """Unpivot each export row into an owner row and a doctor row with the same schema."""

    def role_columns(role: str) -> dict[str, str]:
        return {
            "user_id": f"{role}_id",
            **{name: f"{role}_{name}" for name in _PERSON_COLUMNS},
        }

    roles = {
        "OWNER": role_columns("owner"),
        "DOCTOR": {**role_columns("doctor"), "specialization": "doctor_specialization"},
    }
    return unpivot_roles(
        stamped, "user_type", roles, keep=["hospital_id", *LINEAGE_FIELDS]
    )


def _rename_pet_columns(stamped: DataFrame) -> DataFrame:
    return stamped.withColumnsRenamed({"owner_id": "user_id", "weight_kg": "weight"})


ENTITIES = {
    entity.name: entity
    for entity in (
        Entity(
            "hospital",
            "Hospital details as each delivery stated them",
            "hospital_id hospital_name hospital_address hospital_phone hospital_email",
        ),
        Entity(
            "user",
            "Pet owners and doctors as each delivery stated them",
            """user_id user_type first_name last_name gender dob email phone address city state
               specialization license_number hospital_id""",
            types={"dob": "date"},
            reshape=people,
            rows_per_record=2,
        ),
        Entity(
            "pet",
            "Pets as each delivery stated them",
            "pet_id user_id hospital_id pet_name species breed gender birth_date weight microchip_number",
            types={"birth_date": "date", "weight": "double"},
            reshape=_rename_pet_columns,
        ),
        Entity(
            "visit",
            "Visits with diagnosis, treatment and medication, as each delivery stated them",
            """visit_id pet_id doctor_id hospital_id visit_date visit_time appointment_type
               diagnosis_code diagnosis_description treatment_notes visit_status
               treatment_id treatment_name medication_name dosage""",
            types={"visit_date": "date", "visit_time": "timestamp"},
            optional=("visit_time", "treatment_notes", "visit_status"),
            is_event=True,
        ),
        Entity(
            "invoice",
            "Invoices with exact amounts, as each delivery stated them",
            """invoice_id visit_id hospital_id invoice_date invoice_amount tax_amount discount_amount net_amount
               payment_method payment_status insurance_provider""",
            types={
                "invoice_date": "date",
                "invoice_amount": "decimal(18,2)",
                "tax_amount": "decimal(18,2)",
                "discount_amount": "decimal(18,2)",
                "net_amount": "decimal(18,2)",
            },
            optional=("invoice_date", "net_amount"),
            is_event=True,
        ),
    )
}


def get_entities(names: Iterable[str]) -> list[Entity]:
    """Look up entities by name, ignoring duplicate names."""
    names = list(dict.fromkeys(names))
    if unknown := [name for name in names if name not in ENTITIES]:
        raise ValueError(
            f"There is no entity {unknown[0]!r}; choose from {', '.join(ENTITIES)}"
        )
    return [ENTITIES[name] for name in names]


def extract_entity(stamped: DataFrame, name: str) -> DataFrame:
    """Extract one entity's bronze rows from a batch or stream of export rows with lineage."""
    (entity,) = get_entities([name])
    return entity.validate(entity.project(stamped))
