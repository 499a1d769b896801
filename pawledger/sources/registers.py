"""Typed input tables: the hospitals' operational records, the code lists and the stored landing files."""

from pyspark.sql import DataFrame, SparkSession

# Explicit schemas avoid a Spark job for schema inference and make timestamps without a time zone read as UTC.
SCHEMAS = {
    "landing_files": "file_path string, source_system string, landed_at timestamp, content string",
    "holiday_calendar": "holiday_date date, holiday_name string",
    "lookup_codes": "code_type string, code string, code_label string, parent_code string",
    "practice_sites": """
        site_no bigint, source_system string, hospital_id string, hospital_name string,
        hospital_address string, hospital_phone string, hospital_email string""",
    "practice_people": """
        person_no bigint, user_type string, first_name string, last_name string, gender string, dob date,
        phone string, email string, address string, city string, state string, specialization string""",
    "practice_pets": """
        pet_no bigint, owner_no bigint, pet_name string, species string, breed string, gender string,
        birth_date date, weight_kg decimal(5,2), microchip_number string""",
    "practice_visits": """
        visit_no bigint, site_no bigint, pet_no bigint, doctor_no bigint, visit_date date,
        appointment_type string, diagnosis_code string, diagnosis_description string, treatment_name string,
        medication_name string, dosage string, invoice_amount decimal(10,2), discount_amount decimal(10,2),
        payment_method string, payment_status string, insurance_provider string,
        created_timestamp timestamp, updated_timestamp timestamp""",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from the data folder with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
