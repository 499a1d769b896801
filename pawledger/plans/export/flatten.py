"""Denormalize the hospitals' records into the 52-column export schema."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit, replace, substring

from pawledger.functions.money import compute_tax
from pawledger.sources.dialects import CANONICAL_COLUMNS

PHONE_LENGTH = 10

# Maps each exported ID to its prefix and record number column. IDs have the format <hospital_id>_<prefix><number>.
_ID_PARTS = {
    "visit_id": ("V", "visit_no"),
    "pet_id": ("P", "found_pet"),
    "owner_id": ("O", "found_owner"),
    "doctor_id": ("D", "found_doctor"),
    "treatment_id": ("T", "visit_no"),
    "invoice_id": ("I", "visit_no"),
}


def _select_role_columns(
    people: DataFrame, role: str, *extra_columns: str
) -> DataFrame:
    """Select person columns under role-specific names, formatting phone numbers and addresses for export."""
    passthrough_columns = (
        "first_name",
        "last_name",
        "gender",
        "dob",
        "email",
        "city",
        "state",
        *extra_columns,
    )
    return people.select(
        col("person_no").alias(f"{role}_no"),
        col("person_no").alias(f"found_{role}"),
        substring("phone", 1, PHONE_LENGTH).alias(f"{role}_phone"),
        replace("address", lit("\n"), lit(", ")).alias(f"{role}_address"),
        *(col(name).alias(f"{role}_{name}") for name in passthrough_columns),
    )


def flatten_visits(
    visits: DataFrame, pets: DataFrame, people: DataFrame, sites: DataFrame
) -> DataFrame:
    """Return one typed export row per visit at a registered site, including its ``source_system``.

    If a pet, owner or doctor no longer exists, its columns are null, including its ID. Owners are
    joined to pets first because that is the smaller join. All join inputs come from plain scans, so adaptive
    query execution can broadcast a small input or split a skewed partition.
    """
    pets_with_owners = pets.withColumn("found_pet", col("pet_no")).join(
        _select_role_columns(people, "owner"), "owner_no", "left"
    )
    id_columns = {
        name: concat("hospital_id", lit(f"_{prefix}"), number_column)
        for name, (prefix, number_column) in _ID_PARTS.items()
    }
    return (
        visits.join(
            _select_role_columns(people, "doctor", "specialization"),
            "doctor_no",
            "left",
        )
        .join(pets_with_owners, "pet_no", "left")
        .join(sites, "site_no")
        .withColumns({**id_columns, "tax_amount": compute_tax("invoice_amount")})
        .select("source_system", *CANONICAL_COLUMNS)
    )
