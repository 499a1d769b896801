"""The five masters and three facts: what each accepts, and which version of a record wins."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cache, cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    trim,
    upper,
    when,
)

from pawledger.functions.hashing import content_hash
from pawledger.functions.values import empty_to_null, full_name, parse_as_type
from pawledger.operators.expectations import Rule, passes_all_rules
from pawledger.operators.joins import look_up
from pawledger.operators.keys import KeyPlan
from pawledger.plans.silver import rules
from pawledger.sources.csv_files import legacy_doctor_column
from pawledger.sources.exports import record_fingerprint

# The export columns that are not text, and the types that they are read as.
COLUMN_TYPES = {
    "visit_date": "date",
    "birth_date": "date",
    "weight_kg": "decimal(5,2)",
    "owner_dob": "date",
    "doctor_dob": "date",
    "invoice_amount": "decimal(10,2)",
    "tax_amount": "decimal(10,2)",
    "discount_amount": "decimal(10,2)",
    "created_timestamp": "timestamp",
    "updated_timestamp": "timestamp",
}

OWNER_DETAILS = (
    "first_name",
    "last_name",
    "phone",
    "email",
    "address",
    "city",
    "state",
)

_SILVER_COLUMN_RENAMES = {
    "created_timestamp": "created_at",
    "updated_timestamp": "updated_at",
    "doctor_specialization": "specialization",
    **{f"owner_{name}": name for name in OWNER_DETAILS},
}


def older_doctor_name(exports: DataFrame) -> Column:
    """The single doctor name of a row from an older file, which is among its ``extra_columns``; else null."""
    if "extra_columns" not in exports.columns:
        return lit(None).cast("string")
    return col("extra_columns")[legacy_doctor_column()]


def record_hash(exports: DataFrame) -> Column:
    """A hash that exactly the copies of a record share. Rows that differ in the older doctor name are no copies."""
    older_name = older_doctor_name(exports)
    fingerprint = record_fingerprint()
    return when(older_name.isNull(), fingerprint).otherwise(
        content_hash([fingerprint, older_name])
    )


def cast_exports(exports: DataFrame) -> DataFrame:
    """Export rows with typed values, under silver's names. A query pays only for the columns it uses.

    The :func:`older_doctor_name` stands in for a missing first and last name.
    """
    values = _typed_columns()
    values = {
        **values,
        "doctor_name": coalesce(values["doctor_name"], older_doctor_name(exports)),
    }
    return exports.withColumns(values).withColumnsRenamed(_SILVER_COLUMN_RENAMES)


@cache
def _typed_columns() -> dict[str, Column]:
    medication_name = empty_to_null(trim("medication_name"))
    return {
        **{
            name: parse_as_type(name, data_type)
            for name, data_type in COLUMN_TYPES.items()
        },
        "doctor_name": full_name("doctor_first_name", "doctor_last_name"),
        "medication_id": upper(medication_name),
        "medication_name": medication_name,
    }


@dataclass(frozen=True, eq=False)
class SilverTable:
    """A table with one row per source and ``<entity>_id``.

    Among a record's versions that pass the ``rules``, the latest wins; a tie goes to the greatest
    ``attributes``, in their order. An accepted row always finds its ``parents`` in their own tables.
    The ``optional_parent`` may have been rejected there, which leaves its key null. ``layout`` lists
    the published columns; those that no source sends are null.
    """

    name: str
    entity: str
    attributes: tuple[str, ...]
    layout: str
    rules: tuple[Rule, ...] = ()
    parents: tuple["SilverTable", ...] = ()
    optional_parent: "SilverTable | None" = None

    @property
    def id(self) -> str:
        """The column with a record's id within its source."""
        return f"{self.entity}_id"

    @property
    def key(self) -> str:
        """The column with a record's surrogate key."""
        return f"{self.entity}_key"

    @property
    def natural_key(self) -> list[str]:
        """What identifies a record. The id comes first, since a sort by the few sources would mostly tie."""
        return [self.id, "source_system"]

    @property
    def keyed_tables(self) -> list["SilverTable"]:
        """The tables whose surrogate keys this one holds, itself included."""
        return [
            self,
            *self.parents,
            *([self.optional_parent] if self.optional_parent else []),
        ]

    @cached_property
    def accepts(self) -> Column:
        """Whether a typed row is a version of one of the table's records."""
        return isnotnull(self.id) & passes_all_rules(self.rules)

    @cached_property
    def rejects(self) -> Column:
        """Whether a typed row is quarantined. One without the id is no record at all."""
        return isnotnull(self.id) & ~passes_all_rules(self.rules)

    def ranking(self, wanted: Iterable[str] | None = None) -> list[str]:
        """The columns that decide the winner, as far as they bear on the ``wanted`` ones.

        Later attributes only break ties between versions that agree in all wanted values. Leaving
        them out keeps wide texts out of scans and shuffles.
        """
        wanted = set(self.attributes if wanted is None else wanted)
        needed = max(
            (place for place, name in enumerate(self.attributes, 1) if name in wanted),
            default=0,
        )
        return ["updated_at", *self.attributes[:needed]]

    def accepted_ids(self, typed: DataFrame) -> DataFrame:
        """The natural keys of the accepted rows, with repeats."""
        return typed.filter(self.accepts).select(self.natural_key)

    def with_keys(
        self, rows: DataFrame, plan: KeyPlan, parent_ids: DataFrame | None = None
    ) -> DataFrame:
        """Add all surrogate keys. ``parent_ids`` are the natural keys that the optional parent holds."""
        for table in (self, *self.parents):
            rows = plan.add_key(rows, table.entity)
        if parent := self.optional_parent:
            rows = look_up(
                rows,
                plan.add_key(parent_ids.distinct(), parent.entity),
                parent.natural_key,
            )
        return rows

    def with_keys_except(
        self, rows: DataFrame, plan: KeyPlan, absent_ids: DataFrame
    ) -> DataFrame:
        """:meth:`with_keys`, given instead the distinct natural keys that the optional parent lacks.

        Those are usually few enough to broadcast, which spares the rows a shuffle.
        """
        parent = self.optional_parent
        for table in self.keyed_tables:
            rows = plan.add_key(rows, table.entity)
        marked = look_up(
            rows, absent_ids.withColumn("_absent", lit(True)), parent.natural_key
        )
        return marked.withColumn(
            parent.key, when(isnull("_absent"), col(parent.key))
        ).drop("_absent")

    def laid_out(self, rows: DataFrame) -> DataFrame:
        """Keyed rows in the published layout."""
        names = self.layout.split()
        never_sent = {
            name: lit(None).cast("string") for name in names if name not in rows.columns
        }
        return rows.withColumns(never_sent).select(names)


HOSPITALS = SilverTable(
    "hospital_master",
    "hospital",
    attributes=("hospital_name",),
    layout="hospital_key hospital_id hospital_name source_system created_at updated_at",
)
OWNERS = SilverTable(
    "owner_master",
    "owner",
    attributes=OWNER_DETAILS,
    layout="""owner_key owner_id first_name last_name phone email address city state zip_code
              source_system created_at updated_at""",
    rules=(rules.EMAIL_INVALID,),
)
PETS = SilverTable(
    "pet_master",
    "pet",
    attributes=(
        "pet_name",
        "species",
        "breed",
        "gender",
        "birth_date",
        "weight_kg",
        "microchip_number",
        "owner_id",
    ),
    layout="""pet_key pet_id pet_name species breed gender birth_date weight_kg microchip_number
              owner_id owner_key source_system created_at updated_at""",
    rules=(rules.OWNER_ID_MISSING, rules.PET_NAME_MISSING),
    optional_parent=OWNERS,
)
DOCTORS = SilverTable(
    "doctor_master",
    "doctor",
    attributes=("doctor_name", "specialization"),
    layout="doctor_key doctor_id doctor_name specialization source_system created_at updated_at",
)
MEDICATIONS = SilverTable(
    "medication_master",
    "medication",
    attributes=("medication_name",),
    layout="medication_key medication_id medication_name source_system created_at updated_at",
)
VISITS = SilverTable(
    "visit_fact",
    "visit",
    attributes=(
        "visit_date",
        "pet_id",
        "doctor_id",
        "hospital_id",
        "appointment_type",
        "diagnosis_code",
        "diagnosis_description",
    ),
    layout="""visit_key visit_id visit_date pet_id doctor_id hospital_id pet_key doctor_key hospital_key
              appointment_type visit_reason diagnosis_code diagnosis_description
              source_system created_at updated_at""",
    rules=rules.VISIT_RULES,
    parents=(DOCTORS, HOSPITALS),
    optional_parent=PETS,
)
TREATMENTS = SilverTable(
    "treatment_fact",
    "treatment",
    attributes=("visit_id", "medication_id", "treatment_name", "dosage"),
    layout="""treatment_key treatment_id visit_id medication_id visit_key medication_key
              treatment_name treatment_category source_system dosage frequency created_at""",
    rules=(rules.MEDICATION_MISSING, rules.VISIT_MISSING),
    parents=(VISITS, MEDICATIONS),
)
INVOICES = SilverTable(
    "invoice_fact",
    "invoice",
    attributes=(
        "visit_id",
        "invoice_amount",
        "tax_amount",
        "discount_amount",
        "payment_method",
        "payment_status",
    ),
    layout="""invoice_key invoice_id visit_id visit_key invoice_amount tax_amount discount_amount
              payment_method payment_status source_system created_at""",
    rules=(rules.AMOUNT_NOT_POSITIVE, rules.VISIT_MISSING),
    parents=(VISITS,),
)

SILVER_TABLES = (
    HOSPITALS,
    OWNERS,
    PETS,
    DOCTORS,
    MEDICATIONS,
    VISITS,
    TREATMENTS,
    INVOICES,
)
VALIDATED_TABLES = tuple(table for table in SILVER_TABLES if table.rules)


def with_optional_parents(tables: Sequence[SilverTable]) -> list[SilverTable]:
    """The tables, and those without which their optional keys could not be resolved."""
    needed = set(tables)
    for table in reversed(SILVER_TABLES):
        if table in needed and table.optional_parent:
            needed.add(table.optional_parent)
    return [table for table in SILVER_TABLES if table in needed]
