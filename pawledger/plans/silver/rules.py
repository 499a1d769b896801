"""Data quality rules shared by the silver load, the quality reports and the stream monitor.

The rules apply to typed rows (see :func:`pawledger.plans.silver.model.cast_exports`), in which
unparseable values are already null.
"""

from pawledger.operators.expectations import Rule

AMOUNT_NOT_POSITIVE = Rule("amount_not_positive", "invoice_amount > 0")
DOCTOR_MISSING = Rule("doctor_missing", "doctor_id IS NOT NULL")
EMAIL_INVALID = Rule("email_invalid", "email IS NULL OR contains(email, '@')")
HOSPITAL_MISSING = Rule("hospital_missing", "hospital_id IS NOT NULL")
MEDICATION_MISSING = Rule("medication_missing", "medication_id IS NOT NULL")
OWNER_ID_MISSING = Rule("owner_id_missing", "owner_id IS NOT NULL")
PET_ID_MISSING = Rule("pet_id_missing", "pet_id IS NOT NULL")
PET_NAME_MISSING = Rule("pet_name_missing", "pet_name IS NOT NULL")
VISIT_DATE_MISSING = Rule("visit_date_missing", "visit_date IS NOT NULL")

VISIT_RULES = (DOCTOR_MISSING, HOSPITAL_MISSING, PET_ID_MISSING, VISIT_DATE_MISSING)

# Evaluated on the row itself rather than against stored visits, so the result is independent of arrival order.
VISIT_MISSING = Rule(
    "visit_missing",
    " AND ".join(["visit_id IS NOT NULL", *(rule.condition for rule in VISIT_RULES)]),
)

CORE_ROW_RULES = (
    AMOUNT_NOT_POSITIVE,
    EMAIL_INVALID,
    OWNER_ID_MISSING,
    PET_ID_MISSING,
    PET_NAME_MISSING,
    VISIT_DATE_MISSING,
)
